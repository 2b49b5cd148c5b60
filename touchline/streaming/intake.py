"""Streaming ingestion of the rating and verdict exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from touchline.sources.exports import (
    ACCEPTED,
    RATING_EXPORT,
    REJECTED,
    SKIPPED,
    VERDICT_EXPORT,
    Export,
)
from touchline.sources.store import Store
from touchline.streaming.common import start


@dataclass(frozen=True)
class ExportIntake:
    """Appends each export's lines to the ``accepted`` and ``quarantine`` tables and records status counts per file.

    All three tables are committed together under the batch ID, so replays are idempotent. The query is stateless
    and has no watermark: a late-arriving file is counted under its own delivery date.
    """

    spark: SparkSession
    folder: str

    def store(self, export: Export) -> Store:
        """Return the store for the export's output tables."""
        return Store(self.spark, f"{self.folder}/{export.table}")

    def run(
        self, export: Export, lines: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Ingest a stream of raw lines from one export. See ``common.start`` for ``every``."""

        def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
            validated = export.check(batch_df).persist()
            try:
                tables = {
                    "accepted": export.accepted(validated),
                    "quarantine": export.rejected(validated),
                }
                self.store(export).commit(
                    {**tables, "tallies": _count_statuses_by_file(validated)}, batch_id
                )
            finally:
                validated.unpersist()

        return start(
            lines.writeStream.foreachBatch(ingest_batch),
            f"{self.folder}/checkpoints/{export.table}",
            every,
        )

    def daily_counts(self) -> DataFrame:
        """Count files and skipped, accepted and rejected lines per export and UTC delivery date."""
        schema = "delivery_date date, file_name string, skipped bigint, accepted bigint, rejected bigint"
        rating_counts, verdict_counts = (
            self.store(export)
            .appended("tallies", schema)
            .withColumn("source_table", lit(export.table))
            for export in (RATING_EXPORT, VERDICT_EXPORT)
        )
        return (
            rating_counts.unionByName(verdict_counts)
            .groupBy("source_table", "delivery_date")
            .agg(
                count_distinct("file_name").alias("files"),
                *(
                    F.sum(column).alias(column)
                    for column in ("skipped", "accepted", "rejected")
                ),
            )
        )


def _count_statuses_by_file(validated: DataFrame) -> DataFrame:
    # Use whole days since the epoch to get the UTC date regardless of the session time zone.
    utc_date = date_from_unix_date(
        floor(unix_seconds("delivered_at") / 86_400).cast("int")
    )
    status = col("status")
    return validated.groupBy(utc_date.alias("delivery_date"), "file_name").agg(
        count_if(status == SKIPPED).alias("skipped"),
        count_if(status == ACCEPTED).alias("accepted"),
        count_if(status.isin(*REJECTED)).alias("rejected"),
    )
