"""Streaming results match batch results regardless of arrival order or where the job is interrupted."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    add_parquet_file,
    assert_same_rows,
    make_edge_case_tables,
    run_sql,
    fail_before_commit,
    write_tables,
)
from touchline.plans import exploration, preparation, streams
from touchline.sources.store import Store
from touchline.sources.tables import stream_table
from touchline.streaming.means import RunningMeans

SQL_BY_STREAM = {
    streams.stream_export_intake: streams.DAILY_INTAKE_SQL,
    streams.stream_position_counts: streams.POSITION_TOTALS_SQL,
    streams.stream_attach_labels: exploration.LABELLED_RATINGS_SQL,
    streams.stream_group_mean: preparation.ATTRIBUTE_MEANS_SQL,
}


def shuffle_into_thirds(rows):
    rows = random.Random(2).sample(rows, len(rows))
    return [rows[start::3] for start in range(3)]


def uncommit_last_batch(job_dir: Path):
    """Delete each checkpoint's latest commit log entry to simulate a crash between batch write and commit."""
    for commits_dir in job_dir.rglob("commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("query", SQL_BY_STREAM, ids=lambda query: query.__name__)
def test_results_match_sql_after_each_run_despite_batch_replay(spark, tmp_path, query):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    batches_by_table = {
        name: shuffle_into_thirds(rows)
        for name, rows in make_edge_case_tables().items()
    }
    for step in range(3):
        write_tables(
            data_dir,
            **{name: batches[step] for name, batches in batches_by_table.items()},
        )
        assert_same_rows(
            query(spark, str(data_dir), str(job_dir)),
            run_sql(str(data_dir), SQL_BY_STREAM[query]),
        )
        uncommit_last_batch(job_dir)


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_export_intake,
        streams.stream_position_counts,
        streams.stream_group_mean,
    ],
    ids=lambda query: query.__name__,
)
def test_partially_written_batch_is_rewritten_on_restart(
    spark, odd_dir, tmp_path, query
):
    with fail_before_commit(), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        query(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        query(spark, odd_dir, str(tmp_path)), run_sql(odd_dir, SQL_BY_STREAM[query])
    )


def test_active_queries_process_late_arriving_verdicts(spark, tmp_path):
    tables = make_edge_case_tables()
    data_dir = write_tables(tmp_path / "data", ratings=tables["ratings"])
    means = RunningMeans(spark, str(tmp_path / "job"))
    queries = means.run(
        stream_table(spark, data_dir, "ratings"),
        stream_table(spark, data_dir, "verdicts"),
        every="1 second",
    )
    try:
        queries[0].processAllAvailable()
        add_parquet_file(data_dir, "verdicts", tables["verdicts"])
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_same_rows(means.read(), run_sql(data_dir, preparation.ATTRIBUTE_MEANS_SQL))


def test_scoring_uses_all_ingested_lines_and_model_from_first_run(
    spark, odd_dir, tmp_path
):
    tables = make_edge_case_tables()
    job_dir = tmp_path / "job"
    data_dir = write_tables(
        tmp_path / "data", ratings=tables["ratings"], verdicts=tables["verdicts"]
    )
    for lines in shuffle_into_thirds(tables["rating_lines"]):
        add_parquet_file(data_dir, "rating_lines", lines)
        scores_df = streams.stream_score_players(spark, data_dir, str(job_dir))
        add_parquet_file(
            data_dir,
            "verdicts",
            [(*verdict[:4], "highlighted") for verdict in tables["verdicts"]],
        )
        uncommit_last_batch(job_dir)
    incremental_pdf = scores_df.orderBy("player_id", "position_id").toPandas()
    single_run_pdf = (
        streams.stream_score_players(spark, odd_dir)
        .orderBy("player_id", "position_id")
        .toPandas()
    )
    assert incremental_pdf.drop(columns="score").equals(
        single_run_pdf.drop(columns="score")
    )
    assert list(incremental_pdf.score) == pytest.approx(
        list(single_run_pdf.score), abs=1e-4
    )


def test_running_means_are_correct_after_compaction(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path / "means"), compact_after=0)
    monkeypatch.setattr(RunningMeans, "_store", lambda self: store)
    for offset in range(2):
        data_dir = write_tables(
            tmp_path / "data",
            **{name: rows[offset::2] for name, rows in make_edge_case_tables().items()},
        )
        means_df = streams.stream_group_mean(spark, data_dir, str(tmp_path / "job"))
    assert_same_rows(means_df, run_sql(data_dir, preparation.ATTRIBUTE_MEANS_SQL))
    assert store.superseded("means")


def test_running_means_do_not_use_state_store(spark, odd_dir, tmp_path):
    means = RunningMeans(spark, str(tmp_path))
    queries = means.run(
        stream_table(spark, odd_dir, "ratings"),
        stream_table(spark, odd_dir, "verdicts"),
    )
    assert [
        state
        for query in queries
        for progress in query.recentProgress
        for state in progress.stateOperators
    ] == []
    assert_same_rows(means.read(), run_sql(odd_dir, preparation.ATTRIBUTE_MEANS_SQL))
