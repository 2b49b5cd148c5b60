"""Shared helpers for the streaming jobs."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from touchline.sources.store import Store


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint if one exists.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped. If it is None, the
    query processes all available data and this call blocks until it finishes.
    """
    writer = writer.option("checkpointLocation", checkpoint_path)
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def build_overwrite_writer(
    aggregates: DataFrame, store: Store, table_name: str
) -> DataStreamWriter:
    """Build a writer that commits the complete result of a small streaming aggregation after each micro-batch."""
    write_batch = _make_idempotent(
        store, lambda batch_df, batch_id: store.commit({table_name: batch_df}, batch_id)
    )
    return aggregates.writeStream.outputMode("complete").foreachBatch(write_batch)


def build_upsert_writer(
    aggregates: DataFrame,
    store: Store,
    table_name: str,
    keys: Sequence[str],
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Build a writer that applies ``finish`` to each micro-batch's updated rows and upserts the result."""
    write_batch = _make_idempotent(
        store, lambda df, batch_id: store.upsert(table_name, finish(df), keys, batch_id)
    )
    return aggregates.writeStream.outputMode("update").foreachBatch(write_batch)


def _make_idempotent(
    store: Store, write_batch: Callable[[DataFrame, int], object]
) -> Callable[[DataFrame, int], None]:
    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        if store.holds(batch_id):
            # This replayed batch is already committed, but Spark must still evaluate it to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return write_once


def preaggregate_batches(
    df: DataFrame, aggregate_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Pre-aggregate each Arrow batch with ``aggregate_fn``, matching its output columns to ``schema`` by position.

    Streaming joins and deduplication have no partial aggregation before the shuffle, and adaptive query execution
    does not split their skewed keys. This map-side aggregation reduces each key to one row per Arrow batch,
    regardless of skew.
    """
    column_names = StructType.fromDDL(schema).names

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from aggregate_fn(pa.table(batch)).rename_columns(
                column_names
            ).to_batches()

    return df.mapInArrow(aggregate_partition, schema)


def count_copies(rows: pa.Table) -> pa.Table:
    """Return the distinct rows, with an extra column counting the occurrences of each."""
    return rows.group_by(rows.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
