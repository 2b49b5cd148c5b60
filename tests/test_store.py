import threading

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.support import assert_same_rows
from touchline.runtime import run_in_parallel, create_local_df
from touchline.sources.store import Store, VersionConflictError

SCHEMA = "key bigint, value string"


@pytest.fixture
def table(spark):
    return lambda *rows: create_local_df(spark, rows, SCHEMA)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"), compact_after=2)


def test_empty_store_reports_no_data(store):
    assert not store.holds()
    assert store.appended("rows", SCHEMA).count() == 0
    with pytest.raises(FileNotFoundError, match="No finished output"):
        store.latest("rows")


def test_failed_commit_exposes_no_partial_writes(store, table):
    store.commit({"rows": table((1, "old"))})
    failing_df = (
        table((3, "x"))
        .repartition(2)
        .withColumn("value", raise_error("stopped").cast("string"))
    )
    with pytest.raises(PySparkException):
        store.commit({"rows": table((2, "half")), "other": failing_df})
    assert_same_rows(store.latest("rows"), [(1, "old")])

    store.commit({"rows": table((2, "new"))})
    assert_same_rows(store.latest("rows"), [(2, "new")])
    assert_same_rows(store.appended("rows"), [(1, "old"), (2, "new")])


def test_commit_is_idempotent_per_version(store, table):
    for version in (0, 1, 1):
        store.commit({"rows": table((version, "a"))}, version)
    assert_same_rows(store.appended("rows"), [(0, "a"), (1, "a")])


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(store, table):
    expected = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d")]
    store.upsert("rows", table(*expected), ["key"])
    for change in [(2, "e"), (2, "f"), (None, "g"), (3, "h"), (None, None)]:
        store.upsert("rows", table(change), ["key"])
        expected = [row for row in expected if row[0] != change[0]] + [change]
        assert_same_rows(store.upserted("rows", ["key"]), expected)
    assert not any(
        "/00000000-" in path for path in store.upserted("rows", ["key"]).inputFiles()
    )
    assert [path.split("/")[-2][:8] for path in store.superseded("rows")] == [
        "00000000",
        "00000001",
        "00000002",
    ]


def test_only_one_concurrent_writer_commits_a_version(spark, store, table, monkeypatch):
    original_publish = Store._publish
    publish_barrier = threading.Barrier(2, timeout=120)
    monkeypatch.setattr(
        Store,
        "_publish",
        lambda *args: (publish_barrier.wait(), original_publish(*args)),
    )

    def try_commit(writer: str) -> str | None:
        try:
            store.commit({"rows": table((1, writer))}, version=0)
        except VersionConflictError:
            return None
        return writer

    (successful_writer,) = filter(
        None, run_in_parallel(spark, try_commit, ["first", "second"])
    )
    assert_same_rows(store.appended("rows"), [(1, successful_writer)])


def test_compaction_evaluates_upsert_input_once(spark, store, table):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    for key in range(4):
        store.upsert("rows", table((key, "a")).mapInArrow(count_rows, SCHEMA), ["key"])
    assert rows_processed.value == 4 and store.superseded("rows")
