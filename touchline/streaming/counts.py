"""Running counts per position."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.values import is_missing
from touchline.sources.store import Store
from touchline.streaming.common import (
    count_copies,
    preaggregate_batches,
    build_overwrite_writer,
    start,
)


@dataclass(frozen=True)
class PositionCounts:
    """Counts of ratings, missing values and distinct assessments per position, overwritten after each micro-batch."""

    spark: SparkSession
    folder: str

    def run(self, ratings: DataFrame, every: str | None = None) -> StreamingQuery:
        """Aggregate a ratings stream into counts per position. See ``common.start`` for ``every``."""
        with_position = ratings.filter(col("position_id").isNotNull())
        flagged = with_position.select(
            "position_id",
            is_missing(with_position, "attribute_value").alias("is_missing"),
        )
        # Structured Streaming does not support distinct aggregations, so deduplicate assessments before counting.
        keys = with_position.select("position_id", "analysis_id").dropna()
        key_counts = preaggregate_batches(
            keys, count_copies, "position_id bigint, analysis_id bigint, copies bigint"
        )
        distinct_assessments = key_counts.drop("copies").dropDuplicates()
        counts = (
            flagged.unionByName(distinct_assessments, allowMissingColumns=True)
            .groupBy("position_id")
            .agg(
                count("is_missing").alias("row_count"),
                count_if("is_missing").alias("missing_values"),
                count("analysis_id").alias("analyses"),
            )
        )
        return start(
            build_overwrite_writer(counts, self._store(), "counts"),
            f"{self.folder}/checkpoint",
            every,
        )

    def read(self) -> DataFrame:
        """Return the counts as of the last committed micro-batch."""
        return self._store().latest("counts")

    def _store(self) -> Store:
        return Store(self.spark, f"{self.folder}/counts")
