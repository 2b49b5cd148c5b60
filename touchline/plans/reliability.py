"""Rating reliability queries: inter-rater agreement, and feature drift between existing and new players."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchline.functions.means import mean_from_totals, aggregate_totals
from touchline.functions.values import is_finite
from touchline.operators.agreement import compare_samples, krippendorff_alpha
from touchline.plans import shared_sql as sql
from touchline.profiles import (
    attribute_means,
    is_class_verdict,
    is_valid_outfield_rating,
    with_target,
)
from touchline.schema import PLAYER_KEY
from touchline.sources.exports import RATING_EXPORT
from touchline.sources.tables import read_loaded_tables, read_table

_CASE_KEY = ("match_id", "player_id")
_CASE_RATER_KEY = (*_CASE_KEY, "evaluator_id")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-attribute drift between training profiles and incoming players to check if a model still applies."""
    incoming_means = (
        RATING_EXPORT.read(read_table(spark, data_dir, RATING_EXPORT.table))
        .filter(is_valid_outfield_rating())
        .groupBy(*PLAYER_KEY, "attribute_id")
        .agg(*aggregate_totals("attribute_value"))
        .select("attribute_id", mean_from_totals())
    )
    training_means = attribute_means(*read_loaded_tables(spark, data_dir))
    return compare_samples(
        "attribute_id", "mean_value", training=training_means, delivered=incoming_means
    )


FEATURE_DRIFT_SQL = f"""
WITH {sql.PROFILES}, {sql.DELIVERED_RATINGS}, sides AS (
    SELECT attribute_id, mean_value AS earlier FROM means UNION ALL BY NAME
    SELECT attribute_id, sum(attribute_value) / count(*) AS later FROM delivered_ratings
    WHERE player_id IS NOT NULL AND position_id <> 1 AND attribute_id IS NOT NULL AND attribute_value IS NOT NULL
    GROUP BY player_id, position_id, attribute_id
), gaps AS (
    SELECT *, count(earlier) OVER rising / nullif(count(earlier) OVER whole, 0)
              - count(later) OVER rising / nullif(count(later) OVER whole, 0) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY attribute_id), rising AS (PARTITION BY attribute_id ORDER BY coalesce(earlier, later))
)
SELECT attribute_id, count(earlier) AS training_count, count(later) AS delivered_count,
       avg(earlier) AS training_mean, avg(later) AS delivered_mean, max(abs(gap)) AS ks_distance
FROM gaps GROUP BY attribute_id
"""


def scout_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Krippendorff's alpha for each attribute and the verdict, across scouts of the same player and match."""
    ratings, verdicts = read_loaded_tables(spark, data_dir)
    rating_items = ratings.filter(is_finite("attribute_value")).select(
        *_CASE_RATER_KEY,
        col("attribute_id").cast("string").alias("item"),
        col("attribute_value").alias("value"),
    )
    verdict_items = with_target(verdicts.filter(is_class_verdict())).select(
        *_CASE_RATER_KEY,
        lit("verdict").alias("item"),
        col("target").cast("double").alias("value"),
    )
    totals = (
        rating_items.unionByName(verdict_items)
        .dropna()
        .groupBy("item", *_CASE_RATER_KEY)
        .agg(*aggregate_totals("value"))
    )
    return krippendorff_alpha(
        totals.select("item", *_CASE_KEY, mean_from_totals("opinion")),
        "item",
        _CASE_KEY,
        "opinion",
    )


SCOUT_AGREEMENT_SQL = """
WITH given AS (
    SELECT match_id, player_id, evaluator_id, attribute_id::VARCHAR AS item, attribute_value AS value
    FROM ratings WHERE isfinite(attribute_value) UNION ALL
    SELECT match_id, player_id, evaluator_id, 'verdict', (potential_label = 'highlighted')::INT
    FROM verdicts WHERE potential_label IN ('average', 'highlighted')
), kept AS (
    SELECT item, match_id, player_id, avg(value) AS opinion, var_samp(avg(value)) OVER same_case AS case_variance
    FROM given WHERE COLUMNS(*) IS NOT NULL GROUP BY item, match_id, player_id, evaluator_id
    WINDOW same_case AS (PARTITION BY item, match_id, player_id) QUALIFY count(*) OVER same_case > 1
)
SELECT item, count(DISTINCT (match_id, player_id)) AS cases, count(*) AS opinions,
       avg(case_variance) AS within_variance, var_samp(opinion) AS total_variance,
       1 - within_variance / nullif(total_variance, 0) AS alpha
FROM kept GROUP BY item
"""
