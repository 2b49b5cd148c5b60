"""Load deliveries into typed tables and validate loaded ratings. Invalid records are quarantined."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from touchline.functions.values import is_missing
from touchline.schema import HIGHEST_POINTS, LOWEST_POINTS, RATING_IDS
from touchline.sources.exports import Export
from touchline.sources.ledger import build_ledger_entries, filter_unprocessed_lines
from touchline.sources.store import Store


def load_export(lines: DataFrame, export: Export, path: str) -> Store:
    """Append unprocessed lines to the ``accepted`` and ``quarantine`` tables.

    The ``ledger`` of processed lines is committed atomically with the data, so reruns are idempotent.
    """
    store = Store(lines.sparkSession, path)
    new_df = filter_unprocessed_lines(lines, store, "ledger")
    if store.holds() and new_df.isEmpty():
        return store
    return store.commit(
        {
            "accepted": export.read(new_df),
            "quarantine": export.read_rejects(new_df),
            "ledger": build_ledger_entries(new_df),
        }
    )


def with_failed_checks(
    ratings: DataFrame, position_codes: DataFrame, attribute_codes: DataFrame
) -> DataFrame:
    """Add a ``problems`` column with the comma-separated names of failed checks, or an empty string if all pass."""
    positions = position_codes.select("position_id", lit(True).alias("known_position"))
    attributes = attribute_codes.select(
        "attribute_id", lit(True).alias("known_attribute")
    )
    value_missing = is_missing(ratings, "attribute_value")
    checks = {
        "missing_id": reduce(or_, (col(name).isNull() for name in RATING_IDS)),
        "unknown_position": col("position_id").isNotNull()
        & col("known_position").isNull(),
        "unknown_attribute": col("attribute_id").isNotNull()
        & col("known_attribute").isNull(),
        "missing_value": value_missing,
        "off_scale": ~value_missing
        & ~col("attribute_value").between(LOWEST_POINTS, HIGHEST_POINTS),
    }
    failed_checks = concat_ws(
        ",", *(when(failed, name) for name, failed in checks.items())
    )
    joined_df = ratings.join(positions, "position_id", "left").join(
        attributes, "attribute_id", "left"
    )
    return joined_df.select(*ratings.columns, failed_checks.alias("problems"))


def validate_ratings(
    ratings: DataFrame, position_codes: DataFrame, attribute_codes: DataFrame, path: str
) -> Store:
    """Write valid ratings to ``clean`` and invalid ones to ``quarantine``. A rerun overwrites both tables."""
    checked_df = with_failed_checks(ratings, position_codes, attribute_codes)
    is_valid = col("problems") == ""
    return Store(ratings.sparkSession, path).commit(
        {
            "clean": checked_df.filter(is_valid).drop("problems"),
            "quarantine": checked_df.filter(~is_valid),
        }
    )
