"""Persisted tables that are updated incrementally from new deliveries.

A merge writes only the changed rows and commits atomically. An interrupted merge leaves the table unchanged
and can be retried.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when, zeroifnull

from touchline.functions.means import TOTAL_COLUMNS, mean_from_totals
from touchline.operators.joins import join_null_safe, filter_by_keys
from touchline.profiles import (
    MEANS_KEY,
    attribute_totals,
    labelled_points,
    aggregate_points,
)
from touchline.runtime import materialize, materialize_columns
from touchline.schema import RATINGS, VERDICT_KEY, VERDICTS
from touchline.sources.exports import ACCEPTED, RATING_EXPORT, VERDICT_EXPORT
from touchline.sources.ledger import build_ledger_entries, filter_unprocessed_lines
from touchline.sources.store import Store


@dataclass(frozen=True)
class MeansTable:
    """Attribute means per profile, computed over the initial ``ratings`` and ``verdicts`` and all merged deliveries.

    The store holds sums and counts so that means can be updated incrementally. It also retains the delivered rows,
    since their matching verdicts or ratings may arrive late.
    """

    store: Store
    ratings: DataFrame
    verdicts: DataFrame

    def create(self) -> "MeansTable":
        """Create the table from the initial data if it does not exist."""
        if not self.store.holds():
            totals = attribute_totals(self.ratings, self.verdicts)
            initial_df = totals.withColumns(
                {"outcome": lit("unchanged"), "version": lit(0)}
            )
            self.store.upsert("means", initial_df, MEANS_KEY)
        return self

    def merge(self, rating_lines: DataFrame, verdict_lines: DataFrame) -> "MeansTable":
        """Merge unprocessed rating and verdict lines into the table."""
        rating_lines = filter_unprocessed_lines(
            rating_lines, self.store, "rating_ledger"
        )
        verdict_lines = filter_unprocessed_lines(
            verdict_lines, self.store, "verdict_ledger"
        )
        if rating_lines.isEmpty() and verdict_lines.isEmpty():
            return self
        new_ratings = materialize_columns(
            RATING_EXPORT.read(rating_lines).select(*RATINGS.names)
        )
        new_verdicts = materialize(
            VERDICT_EXPORT.read(verdict_lines).select(*VERDICTS.names)
        )
        delta_totals = materialize(
            aggregate_points(self._new_points(new_ratings, new_verdicts))
        )

        existing_df = filter_by_keys(
            self.store.upserted("means", MEANS_KEY), delta_totals, ["player_id"]
        )
        previous_totals = existing_df.select(
            *MEANS_KEY, struct(*TOTAL_COLUMNS).alias("before")
        )
        changes = delta_totals.join(previous_totals, list(MEANS_KEY), "left").select(
            *MEANS_KEY,
            *(
                (col(name) + zeroifnull(f"before.{name}")).alias(name)
                for name in TOTAL_COLUMNS
            ),
            when(col("before").isNull(), "inserted")
            .otherwise("updated")
            .alias("outcome"),
            lit(self.store.last_version() + 1).alias("version"),
        )
        tables_to_append = {
            "ratings": new_ratings.sortWithinPartitions(*VERDICT_KEY),
            "verdicts": new_verdicts.sortWithinPartitions(*VERDICT_KEY),
            "rating_ledger": build_ledger_entries(rating_lines),
            "verdict_ledger": build_ledger_entries(verdict_lines),
        }
        self.store.upsert("means", changes, MEANS_KEY, along_with=tables_to_append)
        return self

    def read(self) -> DataFrame:
        """Return the means with each row's ``outcome`` from the latest merge: inserted, updated or unchanged."""
        outcome = when(
            col("version") == self.store.last_version(), col("outcome")
        ).otherwise("unchanged")
        return self.store.upserted("means", MEANS_KEY).select(
            *MEANS_KEY, "value_count", mean_from_totals(), outcome.alias("outcome")
        )

    def _new_points(self, new_ratings: DataFrame, new_verdicts: DataFrame) -> DataFrame:
        """Join ratings to verdicts where either side is new. Scans of old rows are pruned by the new report IDs."""
        old_ratings = self.ratings.unionByName(self.store.appended("ratings", RATINGS))
        old_verdicts = self.verdicts.unionByName(
            self.store.appended("verdicts", VERDICTS)
        )
        candidate_verdicts = filter_by_keys(
            old_verdicts, new_ratings, VERDICT_KEY
        ).unionByName(new_verdicts)
        late_matches = labelled_points(
            filter_by_keys(old_ratings, new_verdicts, VERDICT_KEY), new_verdicts
        )
        return labelled_points(new_ratings, candidate_verdicts).unionByName(
            late_matches
        )


@dataclass(frozen=True)
class VerdictTable:
    """A table in which the latest delivered verdict for a scout, player and match replaces all earlier ones.

    Delivered rows record their delivery time, file and line number, so upserts are order-independent and idempotent.
    """

    store: Store

    def create(self, verdicts: DataFrame) -> "VerdictTable":
        """Create the table from the unmodified initial verdicts if it does not exist."""
        if not self.store.holds():
            null_arrival = lit(None).cast(
                "struct<delivered_at: timestamp, file_name: string, line_no: bigint>"
            )
            initial_df = verdicts.withColumns(
                {"outcome": lit("kept"), "arrival": null_arrival}
            )
            self.store.upsert("verdicts", initial_df, VERDICT_KEY)
        return self

    def upsert(self, verdict_lines: DataFrame) -> "VerdictTable":
        """Upsert the latest delivered verdict for each key, unless it or a newer one has already been applied."""
        arrival = struct("delivered_at", "file_name", "line_no").alias("arrival")
        latest_verdicts = materialize(
            VERDICT_EXPORT.check(verdict_lines)
            .filter(col("status") == ACCEPTED)
            .groupBy(*VERDICT_KEY)
            .agg(F.max(struct(arrival, "potential_label")).alias("last"))
            .select(*VERDICT_KEY, "last.*")
        )
        existing_df = (
            filter_by_keys(
                self.store.upserted("verdicts", VERDICT_KEY),
                latest_verdicts,
                VERDICT_KEY,
            )
            .groupBy(*VERDICT_KEY)
            .agg(
                F.max("arrival").alias("applied"),
                bool_or(col("outcome") != "inserted").alias("was_loaded"),
            )
        )
        outcome = when(col("was_loaded"), "replaced").otherwise("inserted")
        changes = materialize(
            join_null_safe(latest_verdicts, existing_df, VERDICT_KEY, "left")
            .filter(col("applied").isNull() | (col("arrival") > col("applied")))
            .select(*VERDICTS.names, outcome.alias("outcome"), "arrival")
        )
        if not changes.isEmpty():
            self.store.upsert("verdicts", changes, VERDICT_KEY)
        return self

    def read(self) -> DataFrame:
        """Return the verdicts with each row's ``outcome`` relative to the initial load: kept, replaced or inserted."""
        return self.store.upserted("verdicts", VERDICT_KEY).drop("arrival")
