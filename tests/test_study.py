import pytest

from tests.support import RATING_HEADER, VERDICT_HEADER, as_line, assessments
from touchline.cli import main


def write_exports(base_dir, ratings, verdicts) -> list[str]:
    """Write the ratings and verdicts exports as CSV files, each with one deliberately malformed line."""
    for name, header, rows in (
        ("ratings", RATING_HEADER, ratings),
        ("verdicts", VERDICT_HEADER, verdicts),
    ):
        (base_dir / name).mkdir()
        (base_dir / name / "day1.csv").write_text(
            "\n".join([header, *map(as_line, rows), "cut;short"])
        )
    return [str(base_dir / "ratings"), str(base_dir / "verdicts")]


def test_single_class_study_exits_with_clear_error(spark, tmp_path, capsys):
    ratings, verdicts = assessments(range(20), seed=3)
    input_dirs = write_exports(
        tmp_path, ratings, [(*verdict[:4], "average") for verdict in verdicts]
    )
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "study",
                "--ratings",
                input_dirs[0],
                "--verdicts",
                input_dirs[1],
                "--folder",
                str(tmp_path / "study"),
            ]
        )
    assert "There is no highlighted profile in the training" in capsys.readouterr().err
