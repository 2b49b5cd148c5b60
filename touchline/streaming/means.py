"""Attribute means, updated incrementally as ratings and verdicts arrive in either order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.means import mean_from_totals, merge_totals
from touchline.operators.joins import filter_by_keys
from touchline.profiles import (
    MEANS_KEY,
    assessment_totals,
    is_class_verdict,
    profile_totals,
)
from touchline.runtime import materialize_columns
from touchline.schema import VERDICT_KEY, VERDICTS
from touchline.sources.store import Store
from touchline.streaming.common import start
from touchline.streaming.history import HistoryTable


@dataclass(frozen=True)
class RunningMeans:
    """Maintains the mean per profile and attribute, upserting changed means after each micro-batch.

    Data can arrive arbitrarily late, so state can never be evicted. A state store would hold an entry for every
    assessment and every mean, and access them one at a time. Instead, assessments and verdicts are stored as sorted
    Parquet, and each micro-batch uses regular batch joins to add newly matched pairs to the stored totals. All three
    tables are updated in a single commit.
    """

    spark: SparkSession
    folder: str

    def run(
        self, ratings: DataFrame, verdicts: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Join the rating and verdict streams and update the means. See ``common.start`` for ``every``."""
        labels = verdicts.filter(is_class_verdict()).select(*VERDICTS.names)
        combined = assessment_totals(ratings).unionByName(
            labels, allowMissingColumns=True
        )
        return [
            start(
                combined.writeStream.foreachBatch(self._add),
                f"{self.folder}/checkpoint",
                every,
            )
        ]

    def read(self) -> DataFrame:
        """Return the means as of the last committed micro-batch."""
        return (
            self._store()
            .upserted("means", MEANS_KEY)
            .select(*MEANS_KEY, "value_count", "mean_value")
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        store = self._store()
        if store.holds(batch_id):
            return
        batch_df = materialize_columns(batch_df)
        is_verdict = col("potential_label").isNotNull()
        assessments = batch_df.filter(~is_verdict).drop("potential_label")
        verdicts = batch_df.filter(is_verdict).select(*VERDICTS.names)
        assessment_history = HistoryTable(
            store, "assessments", assessments.schema, VERDICT_KEY
        )
        verdict_history = HistoryTable(store, "verdicts", verdicts.schema, VERDICT_KEY)
        if batch_id:
            verdicts_to_join = verdicts.unionByName(
                filter_by_keys(
                    verdict_history.before(batch_id), assessments, VERDICT_KEY
                )
            )
            late_match_totals = profile_totals(
                filter_by_keys(
                    assessment_history.before(batch_id), verdicts, VERDICT_KEY
                ),
                verdicts,
            )
            new_totals = materialize_columns(
                profile_totals(assessments, verdicts_to_join).unionByName(
                    late_match_totals
                )
            )
            stored_totals = filter_by_keys(
                store.upserted("means", MEANS_KEY), new_totals, MEANS_KEY
            ).drop("mean_value")
            totals = (
                new_totals.unionByName(stored_totals)
                .groupBy(*MEANS_KEY)
                .agg(*merge_totals())
            )
        else:
            totals = profile_totals(assessments, verdicts)
        runs = {
            table.name: table.run_for(batch_id, df)
            for table, df in (
                (assessment_history, assessments),
                (verdict_history, verdicts),
            )
        }
        store.upsert(
            "means",
            totals.select("*", mean_from_totals()),
            MEANS_KEY,
            batch_id,
            along_with=runs,
        )

    def _store(self) -> Store:
        return Store(self.spark, f"{self.folder}/tables")
