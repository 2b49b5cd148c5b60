"""Query tests on small datasets with hand-computed expected results."""

import pytest

from tests.support import (
    RATING_HEADER,
    VERDICT_HEADER,
    make_delivery_rows,
    write_tables,
)
from touchline.plans import preparation, separation, splits
from touchline.profiles import attribute_means
from touchline.runtime import create_local_df
from touchline.schema import RATINGS, VERDICTS


def rating(report, player, position, attribute, value, scout=9):
    return report, 5, scout, player, position, 100 * report + player, attribute, value


def verdict(report, player, label, scout=9):
    return report, 5, scout, player, label


@pytest.fixture(scope="module")
def one_match(tmp_path_factory):
    """Player 1 has conflicting verdicts, 2 has duplicates, 3 is a goalkeeper, 4 is below average, and 6 is unrated."""
    return write_tables(
        tmp_path_factory.mktemp("one_match"),
        ratings=[
            *(
                rating(1, 1, 2, 81, 10.0),
                rating(1, 1, 2, 82, 20.0),
                rating(2, 1, 2, 81, 50.0, scout=8),
            ),
            *(rating(1, 2, 2, 81, 30.0), rating(1, 3, 1, 201, 70.0)),
            *(rating(1, 4, 3, 81, 1.0), rating(1, 5, 3, 82, 5.0)),
        ],
        verdicts=[
            *(
                verdict(1, 1, "average"),
                verdict(2, 1, "highlighted", scout=8),
                *[verdict(1, 2, "average")] * 2,
            ),
            *(verdict(1, 3, "average"), verdict(1, 3, "highlighted")),
            *(verdict(1, 4, "below_average"), verdict(1, 6, "average")),
        ],
        rating_lines=make_delivery_rows(
            "r.csv", [RATING_HEADER, "3;6;9;7;2;307;81;40", "3;6;9;8;2;308;81;NA"]
        ),
        verdict_lines=make_delivery_rows("v.csv", [VERDICT_HEADER, "3;6;9;7;average"]),
        position_codes=[(2, "stopper")],
        attribute_codes=[
            (81, "pace", False),
            (82, "vision", False),
            (201, "reflexes", True),
        ],
    )


def test_equal_means_tie_regardless_of_rating_count(spark, tmp_path):
    players = range(1, 41)
    data_dir = write_tables(
        tmp_path,
        ratings=[
            rating(1, player, 2, 81, 56.1) for player in players for _ in range(player)
        ],
        verdicts=[
            verdict(1, player, "highlighted" if player % 2 else "average")
            for player in players
        ],
    )
    assert {
        row.roc_auc for row in separation.metric_roc_auc(spark, data_dir).collect()
    } == {0.5}
    assert [
        row.threshold for row in separation.roc_curve(spark, data_dir).collect()
    ] == [56.1]
    assert separation.best_gini_splits(spark, data_dir).collect() == []
    assert all(
        row.place == row.player_id
        for row in preparation.sort_rows(spark, data_dir).collect()
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_means_are_exact_and_preserve_small_differences(spark, partitions):
    scores = {
        1: [1 / 3] * 7,
        2: [55.9, 56.3, 56.1],
        3: [56.1 + 1e-13] * 3,
        4: [1e-300] * 2,
        5: [1e300] * 4,
    }
    ratings = [
        rating(1, player, 2, 81, value)
        for player, values in scores.items()
        for value in values
    ]
    verdicts = create_local_df(
        spark, [verdict(1, player, "average") for player in scores], VERDICTS
    )
    means = attribute_means(
        create_local_df(spark, ratings, RATINGS).repartition(partitions), verdicts
    )
    assert dict(means.select("player_id", "mean_value").collect()) == {
        k: values[-1] for k, values in scores.items()
    }


UNKNOWN_ATTRIBUTE_RATINGS = [
    rating(2, 3, 2, 1_000 + code, 1.0) for code in range(10_001)
]
TWO_PROFILE_RATINGS = [rating(1, 1, 2, 81, 12.0), rating(1, 2, 2, 81, 67.0)]
TWO_VERDICTS = [verdict(1, 1, "average"), verdict(1, 2, "highlighted")]


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (preparation.standard_scale, 2),
        (preparation.name_pivot_columns, 1),
        (preparation.head_rows, 2),
        (preparation.feature_target, 2),
        (separation.metric_roc_auc, 2),
        (separation.confusion_metrics, 2),
        (separation.score_report, 4),
        (splits.fold_scaler_fit, 2),
    ],
)
def test_ignores_unknown_attributes_without_a_verdict(spark, tmp_path, query, rows):
    data_dir = write_tables(
        tmp_path,
        ratings=TWO_PROFILE_RATINGS + UNKNOWN_ATTRIBUTE_RATINGS,
        verdicts=TWO_VERDICTS,
    )
    assert len(query(spark, data_dir).collect()) == rows


def test_long_format_queries_support_high_attribute_cardinality(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ratings=TWO_PROFILE_RATINGS + UNKNOWN_ATTRIBUTE_RATINGS,
        verdicts=[*TWO_VERDICTS, verdict(2, 3, "average")],
    )
    for query in (preparation.standard_scale, separation.confusion_metrics):
        assert query(spark, data_dir).count() == 10_003
