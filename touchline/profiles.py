"""Build player profiles from ratings and verdicts.

A profile holds the mean rating per attribute for one player, position and verdict label. Only outfield players
labelled average or highlighted have profiles. A rating counts once per matching verdict, and the join on ids
is null-safe.

Duplicate verdicts are counted before the join and applied as weights, which avoids many-to-many row explosion.
Means are computed from exact totals, so mathematically equal means compare equal regardless of their inputs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, struct

from touchline.functions.means import mean_from_totals, aggregate_totals, merge_totals
from touchline.functions.values import is_finite
from touchline.operators.folding import reaggregate_packed, pack_values, unpack_totals
from touchline.operators.joins import join_null_safe
from touchline.operators.pivot import (
    added_totals,
    means_by_code,
    pivot_wide,
    unpivot,
    totals_by_code,
)
from touchline.runtime import estimate_num_tasks
from touchline.schema import (
    CLASS_LABELS,
    GOALKEEPER,
    HIGHLIGHTED,
    PLAYER_KEY,
    PROFILE_KEY,
    VERDICT_KEY,
)

MEANS_KEY = (*PROFILE_KEY, "attribute_id")


def is_valid_outfield_rating() -> Column:
    """Return a predicate for outfield ratings with a finite value and non-null player and attribute ids."""
    return (
        col("player_id").isNotNull()
        & (col("position_id") != GOALKEEPER)
        & col("attribute_id").isNotNull()
        & is_finite("attribute_value")
    )


def is_class_verdict() -> Column:
    """Return a predicate for verdicts with a non-null player id and a label in ``CLASS_LABELS``."""
    return col("player_id").isNotNull() & col("potential_label").isin(*CLASS_LABELS)


def with_target(df: DataFrame) -> DataFrame:
    """Add ``target``: 1 for highlighted and 0 for average."""
    return df.withColumn("target", (col("potential_label") == HIGHLIGHTED).cast("int"))


def attach_labels(ratings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Left join ratings to verdicts, with one row per match and a null label for unmatched ratings."""
    return join_null_safe(ratings, verdicts, VERDICT_KEY, "left")


def attach_labels_with_counts(
    rows: DataFrame, verdicts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to deduplicated verdicts; ``copies`` is the number of rows a plain join would produce."""
    verdict_counts = verdicts.groupBy(*VERDICT_KEY, "potential_label").agg(
        count("*").alias("copies")
    )
    return join_null_safe(rows, verdict_counts, VERDICT_KEY, how).fillna(1, ["copies"])


def labelled_row_counts(
    ratings: DataFrame, verdicts: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Count the ``rows`` that ``attach_labels`` would produce per verdict key, label and ``group_cols``."""
    rating_counts = ratings.groupBy(*VERDICT_KEY, *group_cols).agg(
        count("*").alias("rows")
    )
    labelled = attach_labels_with_counts(rating_counts, verdicts, "left")
    return labelled.withColumn("rows", col("rows") * col("copies")).drop("copies")


def labelled_points(ratings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the ratings that contribute to profiles, each with its label and ``copies`` weight."""
    return attach_labels_with_counts(
        ratings.filter(is_valid_outfield_rating()), verdicts.filter(is_class_verdict())
    )


def aggregate_points(labelled_ratings: DataFrame) -> DataFrame:
    """Aggregate the output of ``labelled_points`` into ``means.TOTAL_COLUMNS`` per profile and attribute."""
    return labelled_ratings.groupBy(*MEANS_KEY).agg(
        *aggregate_totals("attribute_value", "copies")
    )


def assessment_totals(ratings: DataFrame) -> DataFrame:
    """Pre-aggregate valid outfield ratings into packed rows by verdict key and position. See ``folding``."""
    valid_ratings = ratings.filter(is_valid_outfield_rating())
    return pack_values(
        valid_ratings, [*VERDICT_KEY, "position_id"], "attribute_id", "attribute_value"
    )


def profile_totals(assessments: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute ``means.TOTAL_COLUMNS`` per profile and attribute from the output of ``assessment_totals``.

    The task count scales with the input size. Rows are pre-aggregated before both shuffles to avoid key skew.
    """
    num_tasks = estimate_num_tasks(assessments, verdicts)
    # Wrapping the join key in a struct makes the comparison null-safe.
    join_key = struct(*VERDICT_KEY)
    verdict_counts = (
        verdicts.filter(is_class_verdict())
        .groupBy(*VERDICT_KEY, "potential_label")
        .count()
    )
    labels = verdict_counts.select(
        join_key.alias("_key"), "potential_label", "count"
    ).repartition(num_tasks, "_key")
    labelled = (
        assessments.withColumn("_key", join_key)
        .repartition(num_tasks, "_key")
        .join(labels.hint("merge"), "_key")
    )
    return unpack_totals(
        reaggregate_packed(labelled, PROFILE_KEY, "attribute_id", "count"),
        PROFILE_KEY,
        "attribute_id",
        num_tasks,
    )


def attribute_totals(ratings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute ``means.TOTAL_COLUMNS`` per profile and attribute, using the same plan for any number of attributes."""
    return profile_totals(assessment_totals(ratings), verdicts)


def attribute_means(ratings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return profiles in long format, with ``value_count`` and ``mean_value`` for each rated attribute."""
    return attribute_totals(ratings, verdicts).select(
        *MEANS_KEY, "value_count", mean_from_totals()
    )


def overall_points(ratings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute each profile's mean rating as ``overall``, pre-aggregating assessments before the join."""
    valid_ratings = ratings.filter(is_valid_outfield_rating())
    assessments = valid_ratings.groupBy(*VERDICT_KEY, "position_id").agg(
        *aggregate_totals("attribute_value")
    )
    labelled = attach_labels_with_counts(
        assessments, verdicts.filter(is_class_verdict())
    )
    totals = labelled.groupBy(*PROFILE_KEY).agg(*merge_totals("copies"))
    return totals.select(*PROFILE_KEY, mean_from_totals("overall"))


def profile_keys(ratings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row per profile with only the key columns."""
    return overall_points(ratings, verdicts).select(*PROFILE_KEY)


def wide_profiles(
    ratings: DataFrame, verdicts: DataFrame, attribute_ids: Sequence[int] | None = None
) -> DataFrame:
    """Pivot the means to one row per profile and one column per attribute id, with nulls for unrated attributes.

    By default, all attributes found in any profile are included in ascending id order, and the table is computed once.
    """
    return pivot_wide(
        attribute_means(ratings, verdicts),
        PROFILE_KEY,
        "attribute_id",
        "mean_value",
        attribute_ids,
    )


def attribute_columns(wide_df: DataFrame) -> list[str]:
    """Return the column names of a wide table that are attribute ids."""
    return [name for name in wide_df.columns if name.lstrip("-").isdigit()]


def unpivot_attributes(
    wide_df: DataFrame, id_cols: Sequence[str], value: str
) -> DataFrame:
    """Unpivot a wide table into ``id_cols``, ``attribute_id`` and a value column named by ``value``."""
    long_df = unpivot(
        wide_df, id_cols, attribute_columns(wide_df), "attribute_id", value
    )
    return long_df.withColumn("attribute_id", col("attribute_id").cast("bigint"))


def player_totals(ratings: DataFrame, attribute_ids: Sequence[int]) -> DataFrame:
    """Aggregate valid ratings of the given attributes per player and position, for batch or streaming input."""
    return (
        ratings.filter(
            is_valid_outfield_rating() & col("attribute_id").isin(list(attribute_ids))
        )
        .groupBy(*PLAYER_KEY)
        .agg(
            count("*").alias("value_count"),
            *totals_by_code("attribute_id", "attribute_value", attribute_ids)
        )
    )


def unlabelled_players(
    ratings: DataFrame, verdicts: DataFrame, attribute_ids: Sequence[int]
) -> DataFrame:
    """Return a wide table of means per player and position, using only ratings that have no label yet."""
    agg_exprs = totals_by_code("attribute_id", "attribute_value", attribute_ids)
    assessments = (
        ratings.filter(is_valid_outfield_rating())
        .groupBy(*VERDICT_KEY, "position_id")
        .agg(*agg_exprs)
    )
    labelled_keys = (
        verdicts.filter(col("potential_label").isNotNull())
        .select(*VERDICT_KEY)
        .distinct()
    )
    unlabelled = join_null_safe(assessments, labelled_keys, VERDICT_KEY, "left_anti")
    return means_by_code(
        unlabelled.groupBy(*PLAYER_KEY).agg(*added_totals(attribute_ids)),
        PLAYER_KEY,
        attribute_ids,
    )
