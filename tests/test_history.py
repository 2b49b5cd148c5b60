from pyspark.sql.types import StructType

from touchline.operators.joins import filter_by_keys
from touchline.sources.store import Store
from touchline.streaming.history import HistoryTable, get_active_runs


def test_active_run_count_stays_small_after_a_million_batches():
    assert [get_active_runs(num_batches) for num_batches in (0, 3, 4, 22)] == [
        set(),
        {0, 1, 2},
        {3},
        {15, 19, 20, 21},
    ]
    assert (
        max(
            len(get_active_runs(num_batches))
            for num_batches in range(4**10 - 100, 4**10)
        )
        == 30
    )


def test_input_file_count_per_batch_stays_bounded(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    history = HistoryTable(store, "rows", StructType.fromDDL("id bigint"), ["id"])
    file_counts = []
    for batch in range(50):
        file_counts.append(len(history.before(batch).inputFiles()))
        store.commit(
            {
                "rows": history.run_for(
                    batch, spark.range(10 * batch, 10 * batch + 10, 1, 1)
                )
            },
            batch,
        )
    assert sorted(row.id for row in history.before(50).collect()) == list(range(500))
    assert max(file_counts) < 20 and file_counts[-1] <= file_counts[15]
    assert len(history.superseded()) == 50 - len(get_active_runs(50))


def test_key_range_filters_are_pushed_down_to_scan(spark, tmp_path, capsys):
    spark.range(100_000).write.parquet(str(tmp_path / "rows"))
    keys_df = spark.range(7, 8).union(spark.range(99_000, 99_010))
    matched_df = filter_by_keys(
        spark.read.parquet(str(tmp_path / "rows")), keys_df, ["id"]
    )
    matched_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "LessThanOrEqual(id,7)" in plan
        and "GreaterThanOrEqual(id,99000)" in plan
        and matched_df.count() == 11
    )
