import pytest

from tests.support import VERDICT_HEADER
from touchline.cli import main


def test_text_files_are_loaded_once(spark, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for day in ("monday", "tuesday"):
        (input_dir / f"{day}.csv").write_text(
            f"{VERDICT_HEADER}\n1;2;3;4;average\n1;2;3;5;average\n1;2\n"
        )
        main(
            [
                "load",
                "verdicts",
                "--files",
                str(input_dir),
                "--folder",
                str(tmp_path / "verdicts"),
            ]
        )
    assert capsys.readouterr().out.splitlines()[-3:] == [
        "files: 2",
        "accepted: 4",
        "quarantine: 2",
    ]


@pytest.mark.parametrize(
    "arguments", [["no_such_query"], ["group_mean", "--folder", "somewhere"]]
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["query", *arguments, "--data", "anywhere"])
