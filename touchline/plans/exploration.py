"""Queries that label, filter and profile the loaded ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit, posexplode, when

from touchline import profiles
from touchline.functions.values import null_safe_not_equal, is_finite
from touchline.jobs.exploration import (
    count_labels,
    count_positions,
    labelled_column_counts,
)
from touchline.operators import profiling
from touchline.operators.quantiles import (
    approximate_quantiles,
    group_for_sketches,
    mean_and_median,
)
from touchline.plans import shared_sql as sql
from touchline.runtime import estimate_num_tasks
from touchline.schema import (
    AVERAGE,
    BELOW_AVERAGE,
    GOALKEEPER,
    HIGHLIGHTED,
    LABELLED_RATINGS,
)
from touchline.sources.tables import read_loaded_tables, read_table


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to the scout's verdict for that player and match. Unmatched ratings get a null label."""
    return profiles.attach_labels(*read_loaded_tables(spark, data_dir))


LABELLED_RATINGS_SQL = f"WITH {sql.PROFILES} SELECT * FROM labelled"


def filter_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out goalkeepers, who are rated on different attributes. Rows with an unknown position are kept."""
    return read_table(spark, data_dir, "ratings").filter(
        null_safe_not_equal("position_id", GOALKEEPER)
    )


OUTFIELD_RATINGS_SQL = "SELECT * FROM ratings WHERE position_id IS DISTINCT FROM 1"


def filter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove goalkeepers and the rare below-average class from the labelled ratings. Unlabelled rows are kept."""
    labelled = profiles.attach_labels(
        filter_position(spark, data_dir), read_table(spark, data_dir, "verdicts")
    )
    return labelled.filter(null_safe_not_equal("potential_label", BELOW_AVERAGE))


FILTERED_RATINGS_SQL = f"""
WITH {sql.PROFILES}
SELECT * FROM labelled WHERE position_id IS DISTINCT FROM 1 AND potential_label IS DISTINCT FROM 'below_average'
"""


def column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in each column of the labelled ratings."""
    return labelled_column_counts(*read_loaded_tables(spark, data_dir))


COLUMN_COUNTS_SQL = f"""
WITH {sql.PROFILES},
present AS (SELECT * REPLACE (nullif(attribute_value, 'NaN'::DOUBLE) AS attribute_value) FROM labelled)
""" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS missing,
       count(DISTINCT {name}) AS uniques FROM present"""
    for name in LABELLED_RATINGS.names
)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the labelled ratings cheaply, with exact missing counts and sketch-based distinct counts."""
    counts = labelled_column_counts(
        *read_loaded_tables(spark, data_dir), approximate=True
    )
    return counts.select(
        "column_name", "missing", col("uniques").alias("uniques_estimate")
    )


def summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, counts and first values of each ratings and verdicts column, before the join."""

    def summarize_table(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        summary = profiling.summarize(df, order=df.columns)
        return summary.select(lit(table_name).alias("source_table"), "*")

    return summarize_table("ratings").unionByName(summarize_table("verdicts"))


def position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled rating rows per position, most frequent first."""
    return count_positions(*read_loaded_tables(spark, data_dir))


POSITION_COUNTS_SQL = f"""
WITH {sql.PROFILES}
SELECT position_id, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, position_id) AS place
FROM labelled WHERE position_id IS NOT NULL GROUP BY position_id
"""


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outfield rating rows per label, most frequent first. Labels are not normalized."""
    return count_labels(*read_loaded_tables(spark, data_dir))


LABEL_COUNTS_SQL = f"""
WITH {sql.PROFILES}
SELECT potential_label, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, potential_label) AS place
FROM labelled WHERE potential_label IS NOT NULL AND position_id IS DISTINCT FROM 1 GROUP BY potential_label
"""


def attribute_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the counts and mean ratings of highlighted and average profiles by position and attribute."""
    means = {
        label: when(col("potential_label") == label, col("mean_value"))
        for label in (HIGHLIGHTED, AVERAGE)
    }
    agg_exprs = {
        **{f"{label}_profiles": count(mean) for label, mean in means.items()},
        **{f"{label}_mean": avg(mean) for label, mean in means.items()},
    }
    return (
        profiles.attribute_means(*read_loaded_tables(spark, data_dir))
        .groupBy("position_id", "attribute_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .join(read_table(spark, data_dir, "position_codes"), "position_id", "left")
        .join(read_table(spark, data_dir, "attribute_codes"), "attribute_id", "left")
        .select(
            "position_id", "attribute_id", "position_name", "attribute_name", *agg_exprs
        )
    )


ATTRIBUTE_CONTRAST_SQL = f"""
WITH {sql.PROFILES}
SELECT position_id, attribute_id, position_name, attribute_name,
       count(*) FILTER (target = 1) AS highlighted_profiles, count(*) FILTER (target = 0) AS average_profiles,
       avg(mean_value) FILTER (target = 1) AS highlighted_mean, avg(mean_value) FILTER (target = 0) AS average_mean
FROM means LEFT JOIN position_codes USING (position_id) LEFT JOIN attribute_codes USING (attribute_id)
GROUP BY ALL
"""


def approx_attribute_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate attribute deciles across profiles, using one mergeable quantile sketch per attribute."""
    deciles = approximate_quantiles(
        "mean_value", [decile / 10 for decile in range(1, 10)]
    )
    means = profiles.attribute_means(*read_loaded_tables(spark, data_dir))
    return (
        group_for_sketches(means, ["attribute_id"], estimate_num_tasks(means))
        .agg(count("*").alias("profiles"), deciles.alias("deciles"))
        .select(
            "attribute_id",
            "profiles",
            posexplode("deciles").alias("index", "cut_value"),
        )
        .select(
            "attribute_id", (col("index") + 1).alias("decile"), "profiles", "cut_value"
        )
    )


def scout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each scout's workload, mean and median rating, and fraction of highlighted verdicts."""
    ratings, verdicts = (
        df.filter(col("evaluator_id").isNotNull())
        for df in read_loaded_tables(spark, data_dir)
    )
    workload = (
        ratings.groupBy("evaluator_id", "player_id", "match_id")
        .count()
        .groupBy("evaluator_id")
        .agg(
            F.sum("count").alias("rating_rows"),
            count_distinct("player_id").alias("players"),
            count_distinct("match_id").alias("matches"),
        )
    )
    rating_stats = mean_and_median(
        ratings.filter(is_finite("attribute_value")), "evaluator_id", "attribute_value"
    )
    verdict_stats = (
        profiles.with_target(verdicts)
        .groupBy("evaluator_id")
        .agg(
            count("target").alias("labelled"), avg("target").alias("highlighted_share")
        )
    )
    return (
        workload.join(rating_stats, "evaluator_id", "left")
        .join(verdict_stats, "evaluator_id", "full")
        .fillna(0, ["rating_rows", "players", "matches", "labelled"])
    )


SCOUT_SUMMARY_SQL = """
SELECT evaluator_id, count(rated) AS rating_rows, count(DISTINCT player_id) AS players,
       count(DISTINCT match_id) AS matches,
       avg(attribute_value) FILTER (isfinite(attribute_value)) AS mean_value,
       median(attribute_value) FILTER (isfinite(attribute_value)) AS median_value,
       count(potential_label) AS labelled, avg((potential_label = 'highlighted')::INT) AS highlighted_share
FROM (SELECT *, true AS rated FROM ratings UNION ALL BY NAME SELECT evaluator_id, potential_label FROM verdicts)
WHERE evaluator_id IS NOT NULL GROUP BY ALL
"""
