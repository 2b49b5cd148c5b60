"""Data quality queries that report invalid records and rows dropped or duplicated during preparation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    when,
    zeroifnull,
)

from touchline.functions.values import null_safe_not_equal
from touchline.jobs.loading import validate_ratings
from touchline.operators.joins import join_null_safe
from touchline.operators.pivot import distinct_codes
from touchline.plans import shared_sql as sql
from touchline.profiles import (
    is_class_verdict,
    is_valid_outfield_rating,
    profile_keys,
    wide_profiles,
    with_target,
)
from touchline.runtime import create_local_df, materialize, new_scratch_path
from touchline.schema import BELOW_AVERAGE, GOALKEEPER, PROFILE_KEY, VERDICT_KEY
from touchline.sources.tables import read_loaded_tables, read_table


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check join cardinality between ratings and verdicts, flagging keys that are unmatched or would fan out."""
    ratings, verdicts = read_loaded_tables(spark, data_dir)
    rating_counts = ratings.groupBy(*VERDICT_KEY, "analysis_id").agg(
        count("*").alias("rating_rows")
    )
    verdict_counts = verdicts.groupBy(*VERDICT_KEY, "potential_label").agg(
        count("*").alias("verdict_rows")
    )
    status = (
        when(col("rating_rows") == 0, "no_ratings")
        .when(col("verdict_rows") == 0, "no_verdict")
        .when(col("label_count") > 1, "conflict")
        .when(col("verdict_rows") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        rating_counts.unionByName(verdict_counts, allowMissingColumns=True)
        .groupBy(*VERDICT_KEY)
        .agg(
            zeroifnull(F.sum("rating_rows")).alias("rating_rows"),
            zeroifnull(F.sum("verdict_rows")).alias("verdict_rows"),
            count("analysis_id").alias("analyses"),
            count("potential_label").alias("label_count"),
        )
        .withColumn("status", status)
    )


JOIN_COVERAGE_SQL = """
SELECT *, CASE WHEN rating_rows = 0 THEN 'no_ratings' WHEN verdict_rows = 0 THEN 'no_verdict'
               WHEN label_count > 1 THEN 'conflict' WHEN verdict_rows > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM (SELECT task_response_id, match_id, evaluator_id, player_id, count(rated) AS rating_rows,
             count(*) - count(rated) AS verdict_rows, count(DISTINCT analysis_id) AS analyses,
             count(DISTINCT potential_label) AS label_count
      FROM (SELECT *, true AS rated FROM ratings UNION ALL BY NAME FROM verdicts) GROUP BY ALL)
"""


def rating_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate the loaded ratings against the lookup tables and the rating scale, and return the quarantined rows."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("ratings", "position_codes", "attribute_codes")
    )
    return validate_ratings(
        *tables, folder or new_scratch_path(spark, "validation")
    ).latest("quarantine")


FAILED_RATINGS_SQL = """
SELECT *, concat_ws(',',
    CASE WHEN list_count([task_response_id, match_id, evaluator_id, player_id, position_id, analysis_id,
                          attribute_id]) < 7 THEN 'missing_id' END,
    CASE WHEN position_id NOT IN (SELECT position_id FROM position_codes) THEN 'unknown_position' END,
    CASE WHEN attribute_id NOT IN (SELECT attribute_id FROM attribute_codes) THEN 'unknown_attribute' END,
    CASE WHEN attribute_value IS NULL OR isnan(attribute_value) THEN 'missing_value'
         WHEN attribute_value NOT BETWEEN 1 AND 100 THEN 'off_scale' END) AS problems
FROM ratings WHERE problems <> ''
"""


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, players, assessments and attributes remaining after each preparation stage.

    All stages are computed in a single pass. Ratings are pre-aggregated by assessment and filter outcome, with
    attribute IDs packed into 64-bit bitmaps. Each aggregated row is then weighted by its multiplicity at each stage.
    """
    ratings, verdicts = read_loaded_tables(spark, data_dir)
    aggregated_ratings = ratings.groupBy(
        *VERDICT_KEY,
        "analysis_id",
        null_safe_not_equal("position_id", GOALKEEPER).alias("is_outfield"),
        is_valid_outfield_rating().alias("is_usable"),
        shiftright("attribute_id", 6).alias("word"),
    ).agg(
        count("*").alias("rows"),
        expr("bit_or(shiftleft(1L, int(attribute_id & 63)))").alias("bits"),
    )
    verdict_counts = verdicts.groupBy(*VERDICT_KEY).agg(
        count("*").alias("verdicts"),
        count_if(null_safe_not_equal("potential_label", BELOW_AVERAGE)).alias(
            "kept_verdicts"
        ),
        count_if(is_class_verdict()).alias("class_verdicts"),
    )
    multiplicity_by_stage = {
        "loaded": lit(1),
        "joined": coalesce("verdicts", lit(1)),
        "outfield": when(col("is_outfield"), coalesce("verdicts", lit(1))),
        "not_below_average": when(
            col("is_outfield"), coalesce("kept_verdicts", lit(1))
        ),
        "usable": when(col("is_usable"), col("class_verdicts")),
    }
    stage_rows = (
        materialize(
            join_null_safe(aggregated_ratings, verdict_counts, VERDICT_KEY, "left")
        )
        .select(
            "*",
            posexplode(array(*multiplicity_by_stage.values())).alias("index", "copies"),
        )
        .filter(col("copies") > 0)
    )
    counts = stage_rows.groupBy("index").agg(
        F.sum(col("rows") * col("copies")).alias("row_count"),
        count_distinct("player_id").alias("players"),
        count_distinct("analysis_id").alias("analyses"),
    )
    bit_counts = stage_rows.groupBy("index", "word").agg(
        bit_count(bit_or("bits")).alias("attributes")
    )
    attribute_counts = bit_counts.groupBy("index").agg(
        F.sum("attributes").alias("attribute_count")
    )
    stages = [
        (index, stage, index + 1) for index, stage in enumerate(multiplicity_by_stage)
    ]
    stages_df = create_local_df(spark, stages, "index int, stage string, stage_no int")
    return (
        stages_df.join(counts, "index", "left")
        .join(attribute_counts, "index", "left")
        .drop("index")
        .fillna(0)
    )


FILTER_FUNNEL_SQL = f"""
WITH {sql.PROFILES},
outfield AS (FROM labelled WHERE position_id IS DISTINCT FROM 1),
kept AS (FROM outfield WHERE potential_label IS DISTINCT FROM 'below_average')
""" + " UNION ALL ".join(
    f"""
SELECT '{stage}' AS stage, {number} AS stage_no, count(*) AS row_count, count(DISTINCT player_id) AS players,
       count(DISTINCT analysis_id) AS analyses, count(DISTINCT attribute_id) AS attribute_count FROM {table}"""
    for number, stage, table in [
        (1, "loaded", "ratings"),
        (2, "joined", "labelled"),
        (3, "outfield", "outfield"),
        (4, "not_below_average", "kept"),
        (5, "usable", "points"),
    ]
)


def pivot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List profiles with missing outfield attributes, which are mean-imputed for the classifiers."""
    attribute_codes = read_table(spark, data_dir, "attribute_codes")
    expected_codes = distinct_codes(
        attribute_codes.filter(~col("keeper_only")), "attribute_id"
    )
    missing_ids = expr(
        f"array({', '.join(f'if(`{code}` IS NULL, {code}L, NULL)' for code in expected_codes)})"
    )
    return (
        materialize(wide_profiles(*read_loaded_tables(spark, data_dir), expected_codes))
        .select(
            *PROFILE_KEY,
            array_compact(missing_ids.cast("array<bigint>")).alias("missing_ids"),
        )
        .select(*PROFILE_KEY, size("missing_ids").alias("missing_count"), "missing_ids")
        .filter(col("missing_count") > 0)
    )


PIVOT_GAPS_SQL = f"""
WITH {sql.PROFILES}, expected AS (
    SELECT *, unnest((SELECT list(attribute_id) FROM attribute_codes WHERE NOT keeper_only)) AS attribute_id
    FROM profiles
)
SELECT {sql.PROFILE_KEY_COLUMNS}, count(*)::INT AS missing_count, list(attribute_id ORDER BY attribute_id) AS missing_ids
FROM expected ANTI JOIN means USING ({sql.PROFILE_KEY_COLUMNS}, attribute_id) GROUP BY ALL
"""


def split_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players with multiple profiles, which can cause leakage between the training and test sets."""
    player_stats = (
        with_target(profile_keys(*read_loaded_tables(spark, data_dir)))
        .groupBy("player_id")
        .agg(
            count("*").cast("int").alias("profiles"),
            sort_array(collect_set("position_id")).alias("position_ids"),
            F.sum("target").cast("int").alias("highlighted_profiles"),
        )
    )
    # A position has one profile per label, so each extra profile indicates a position with conflicting labels.
    conflict_count = col("profiles") - size("position_ids")
    return player_stats.filter(col("profiles") > 1).withColumn(
        "disputed_positions", conflict_count
    )


SPLIT_PLAYERS_SQL = f"""
WITH {sql.PROFILES}
SELECT player_id, sum(labels)::INT AS profiles, list(position_id ORDER BY position_id) AS position_ids,
       sum(highlighted)::INT AS highlighted_profiles, count(*) FILTER (labels = 2)::INT AS disputed_positions
FROM (SELECT player_id, position_id, count(*) AS labels, sum(target) AS highlighted FROM profiles GROUP BY ALL)
GROUP BY player_id HAVING sum(labels) > 1
"""
