"""Feature engineering queries that transform labelled ratings into feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, map_keys

from touchline.features import build_labelled_examples, new_player_features
from touchline.functions.values import null_safe_not_equal, to_double_array
from touchline.operators.encoding import encode_labels, fit_label_codes
from touchline.operators.ordering import top_n_rows, with_row_number
from touchline.operators.pivot import collect_to_map
from touchline.operators.scaling import Scaler, fit_scaling_by_group, with_z_score
from touchline.plans import shared_sql as sql
from touchline.profiles import (
    attribute_columns,
    attribute_means,
    overall_points,
    wide_profiles,
)
from touchline.runtime import materialize, new_scratch_path
from touchline.schema import BELOW_AVERAGE, PLAYER_KEY, PROFILE_KEY
from touchline.sources.exports import RATING_EXPORT
from touchline.sources.store import Store
from touchline.sources.tables import read_loaded_tables, read_table

# IDs of the outfield attributes on the scouting form.
OUTFIELD_ATTRIBUTES = range(81, 115)


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outfield player's mean rating by attribute, position and label."""
    return attribute_means(*read_loaded_tables(spark, data_dir))


ATTRIBUTE_MEANS_SQL = f"WITH {sql.PROFILES} SELECT * EXCLUDE (target) FROM means"


def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the ratings into a table of means with a fixed schema: one column per outfield attribute."""
    ratings, verdicts = read_loaded_tables(spark, data_dir)
    outfield_ratings = ratings.filter(col("attribute_id").isin(*OUTFIELD_ATTRIBUTES))
    wide_df = wide_profiles(outfield_ratings, verdicts, OUTFIELD_ATTRIBUTES)
    return wide_df.toDF(
        *PROFILE_KEY, *(f"attr_{attribute_id}" for attribute_id in OUTFIELD_ATTRIBUTES)
    )


WIDE_MEANS_SQL = f"""
WITH {sql.PROFILES}
SELECT {sql.PROFILE_KEY_COLUMNS},
       {", ".join(f"min(mean_value) FILTER (attribute_id = {code}) AS attr_{code}" for code in OUTFIELD_ATTRIBUTES)}
FROM means WHERE attribute_id BETWEEN 81 AND 114 GROUP BY ALL
"""


def name_pivot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the pivot columns from the data and return their names, ordinals, and non-null and null counts."""
    means = attribute_means(*read_loaded_tables(spark, data_dir))
    profiles = materialize(
        collect_to_map(means, PROFILE_KEY, "attribute_id", "value_count")
    )
    counts = (
        profiles.select(explode(map_keys("cells")).alias("attribute_id"))
        .groupBy("attribute_id")
        .count()
    )
    return with_row_number(
        counts, ["attribute_id"], "ordinal", start=len(PROFILE_KEY) + 1
    ).select(
        "attribute_id",
        col("attribute_id").cast("string").alias("column_name"),
        col("ordinal").cast("int"),
        col("count").alias("filled"),
        (profiles.count() - col("count")).alias("missing"),
    )


PIVOT_COLUMNS_SQL = f"""
WITH {sql.PROFILES}
SELECT attribute_id, attribute_id::VARCHAR AS column_name,
       (3 + row_number() OVER (ORDER BY attribute_id))::INT AS ordinal,
       count(mean_value) AS filled, count(*) - count(mean_value) AS missing
FROM cells GROUP BY attribute_id
"""


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five rows of the wide table in key order."""
    wide_df = wide_profiles(*read_loaded_tables(spark, data_dir))
    return top_n_rows(
        wide_df.select(
            *PROFILE_KEY, to_double_array(attribute_columns(wide_df)).alias("means")
        ),
        PROFILE_KEY,
        5,
    )


HEAD_ROWS_SQL = f"""
WITH {sql.PROFILES}
SELECT row_number() OVER (ORDER BY {sql.PROFILE_KEY_COLUMNS})::INT AS place, {sql.PROFILE_KEY_COLUMNS},
       list(mean_value ORDER BY attribute_id) AS means
FROM cells GROUP BY {sql.PROFILE_KEY_COLUMNS} QUALIFY place <= 5
"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all profiles by overall rating, highest first."""
    return with_row_number(
        overall_points(*read_loaded_tables(spark, data_dir)),
        [desc("overall"), *PROFILE_KEY],
        "place",
    )


RANKED_PROFILES_SQL = f"""
WITH {sql.PROFILES}
SELECT {sql.PROFILE_KEY_COLUMNS}, overall, row_number() OVER (ORDER BY overall DESC, {sql.PROFILE_KEY_COLUMNS}) AS place FROM profiles
"""


def label_encode(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit and save a label-to-code mapping in sorted label order, then use it to encode the verdicts."""
    verdicts = read_table(spark, data_dir, "verdicts").filter(
        null_safe_not_equal("potential_label", BELOW_AVERAGE)
    )
    store = Store(spark, folder or new_scratch_path(spark, "labels"))
    store.commit({"label_codes": fit_label_codes(verdicts, "potential_label")})
    return encode_labels(verdicts, "potential_label", store.latest("label_codes"))


ENCODED_VERDICTS_SQL = """
SELECT *, CASE WHEN potential_label IS NOT NULL
               THEN dense_rank() OVER (ORDER BY potential_label NULLS LAST) - 1 END::INT AS label_code
FROM verdicts WHERE potential_label IS DISTINCT FROM 'below_average'
"""


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each attribute's centre and scale, giving equal weight to every profile that has the attribute."""
    scaling = fit_scaling_by_group(
        attribute_means(*read_loaded_tables(spark, data_dir)),
        "attribute_id",
        "mean_value",
    )
    return scaling.withColumnRenamed("count", "profiles")


SCALING_SQL = f"WITH {sql.PROFILES} SELECT * FROM scaling"


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's attribute means with their z-scores."""
    means = materialize(
        attribute_means(*read_loaded_tables(spark, data_dir)).drop("value_count")
    )
    return with_z_score(means, "attribute_id", "mean_value")


STANDARD_SCORES_SQL = f"WITH {sql.PROFILES} SELECT * EXCLUDE (target) FROM cells WHERE mean_value IS NOT NULL"


def feature_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each profile's feature vector and binary target. Use ``feature_names`` to get the feature names."""
    return build_labelled_examples(*read_loaded_tables(spark, data_dir)).rows


FEATURE_VECTORS_SQL = f"WITH {sql.PROFILES} SELECT * FROM vectors"


def scale_new_players(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply the saved scaler to incoming ratings, first fitting and saving one from the loaded data if needed."""
    store = Store(spark, folder or new_scratch_path(spark, "scaling"))
    if not store.holds():
        wide_df = wide_profiles(*read_loaded_tables(spark, data_dir))
        store.commit(
            {"scaling": Scaler.fit(wide_df, attribute_columns(wide_df)).to_frame(spark)}
        )
    incoming_ratings = RATING_EXPORT.read(
        read_table(spark, data_dir, RATING_EXPORT.table)
    )
    player_features = new_player_features(
        incoming_ratings, Scaler.from_frame(store.latest("scaling"))
    )
    return player_features.select(*PLAYER_KEY, "rated", "features")


NEW_PLAYER_FEATURES_SQL = f"""
WITH {sql.PROFILES}, {sql.DELIVERED_RATINGS}, scores AS (
    SELECT player_id, position_id, attribute_id, (avg(attribute_value) - centre) / scale AS z_score
    FROM delivered_ratings JOIN scaling USING (attribute_id)
    WHERE player_id IS NOT NULL AND position_id <> 1 AND attribute_value IS NOT NULL
    GROUP BY player_id, position_id, attribute_id, centre, scale
), slots AS (
    SELECT *, unnest((SELECT list(attribute_id) FROM scaling)) AS attribute_id
    FROM (SELECT DISTINCT player_id, position_id FROM scores)
)
SELECT player_id, position_id, count(z_score)::INT AS rated,
       list_prepend(position_id::DOUBLE, list(coalesce(z_score, 0) ORDER BY attribute_id)) AS features
FROM slots LEFT JOIN scores USING (player_id, position_id, attribute_id) GROUP BY player_id, position_id
"""
