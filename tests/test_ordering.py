import random
import statistics
from collections import Counter

from pyspark.sql.functions import desc

from tests.support import assert_same_rows, session_settings
from touchline.operators.ordering import (
    top_n_rows,
    with_row_number,
    with_group_row_number,
    with_running_totals,
)
from touchline.operators.quantiles import mean_and_median
from touchline.runtime import create_local_df

SCHEMA = "team string, id bigint, amount bigint"
MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": 11}


def make_skewed_rows():
    rng = random.Random(3)
    return [
        (rng.choice(["hot"] * 6 + [None] * 3 + ["a", "z", str(i)]), i, rng.randrange(9))
        for i in range(400)
    ]


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    rows = make_skewed_rows()
    with session_settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = with_row_number(
            create_local_df(spark, rows, SCHEMA), [desc("amount"), "id"], "place"
        )
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)],
    )


def test_running_totals_for_groups_spanning_range_partitions(spark):
    rows = make_skewed_rows()
    sums = Counter()
    counts = Counter()
    expected = []
    for team, row_id, amount in rows:
        sums[team] += amount
        counts[team] += 1
        expected.append((team, row_id, amount, sums[team], counts[team]))
    with session_settings(spark, MANY_PARTITIONS_CONF):
        totals_df = with_running_totals(
            create_local_df(spark, rows, SCHEMA), ["team"], ["id"], {"so_far": "amount"}
        )
        assert_same_rows(
            with_group_row_number(totals_df, ["team"], ["id"], "place"), expected
        )


def test_top_n_returns_all_rows_when_fewer_than_n(spark):
    df = create_local_df(spark, [("b", 1, 0), ("a", 2, 0)], SCHEMA)
    assert_same_rows(top_n_rows(df, ["team"], 5), [(1, "a", 2, 0), (2, "b", 1, 0)])


def test_median_handles_odd_and_even_counts_and_duplicates(spark):
    groups = {
        "odd": [5.0, 1.0, 9.0],
        "even": [1.0, 2.0, 10.0, 20.0],
        "repeats": [1.0] * 50 + [3.0] * 50,
        "one": [4.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    assert_same_rows(
        mean_and_median(
            create_local_df(spark, rows, "name string, value double"), "name", "value"
        ),
        [
            (name, statistics.mean(values), statistics.median(values))
            for name, values in groups.items()
        ],
    )
