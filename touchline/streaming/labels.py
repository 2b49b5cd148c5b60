"""Incremental join of the rating and verdict streams, where either side may arrive first.

Data can arrive arbitrarily late, so every rating must be retained to match future verdicts. A stream-stream join
would hold them all in the state store, with each hot key in a single partition. Instead, both sides are stored as
sorted Parquet, and each micro-batch is joined to the matching key ranges of that history. These are regular batch
joins, so Spark can broadcast one side or split skewed partitions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.joins import join_null_safe, filter_by_keys
from touchline.runtime import broadcast_if_small, materialize
from touchline.schema import LABELLED_RATINGS, RATINGS, VERDICT_KEY, VERDICTS
from touchline.sources.store import Store
from touchline.streaming.common import start
from touchline.streaming.history import HistoryTable


@dataclass(frozen=True)
class LabelledRatings:
    """Appends each matching rating-verdict pair to the ``labelled`` table as soon as both sides have arrived."""

    spark: SparkSession
    folder: str

    def run(
        self, ratings: DataFrame, verdicts: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Join the rating and verdict streams. See ``common.start`` for ``every``."""
        combined = ratings.withColumn("is_rating", lit(True)).unionByName(
            verdicts.withColumn("is_rating", lit(False)), allowMissingColumns=True
        )
        return start(
            combined.writeStream.foreachBatch(self._pair),
            f"{self.folder}/checkpoint",
            every,
        )

    def read(self) -> DataFrame:
        """Return all joined rows so far, plus one row with a null label for each unmatched rating."""
        versions = self._store().versions()
        ratings, verdicts = (
            history.before(len(versions)) for history in self.histories()
        )
        unmatched = join_null_safe(
            ratings, verdicts.select(*VERDICT_KEY).distinct(), VERDICT_KEY, "left_anti"
        )
        matched = self._store().appended("labelled", LABELLED_RATINGS, versions)
        return matched.unionByName(unmatched, allowMissingColumns=True)

    def histories(self) -> tuple[HistoryTable, HistoryTable]:
        """Return the rating and verdict history tables."""
        store = self._store()
        return HistoryTable(store, "ratings", RATINGS, VERDICT_KEY), HistoryTable(
            store, "verdicts", VERDICTS, VERDICT_KEY
        )

    def _pair(self, batch_df: DataFrame, batch_id: int) -> None:
        store, (rating_history, verdict_history) = self._store(), self.histories()
        if store.holds(batch_id):
            return
        ratings = batch_df.filter(col("is_rating")).select(*RATINGS.names)
        verdicts = verdicts_to_join = materialize(
            batch_df.filter(~col("is_rating")).select(*VERDICTS.names)
        )
        if batch_id:
            verdicts_to_join = verdicts.unionByName(
                filter_by_keys(verdict_history.before(batch_id), ratings, VERDICT_KEY)
            )
        labelled = join_null_safe(
            ratings, broadcast_if_small(verdicts_to_join), VERDICT_KEY
        )
        if batch_id:
            prior_ratings = filter_by_keys(
                rating_history.before(batch_id), verdicts, VERDICT_KEY
            )
            labelled = labelled.unionByName(
                join_null_safe(prior_ratings, broadcast_if_small(verdicts), VERDICT_KEY)
            )
        runs = {
            "ratings": rating_history.run_for(batch_id, ratings),
            "verdicts": verdict_history.run_for(batch_id, verdicts),
        }
        store.commit({**runs, "labelled": labelled}, batch_id)

    def _store(self) -> Store:
        return Store(self.spark, f"{self.folder}/tables")
