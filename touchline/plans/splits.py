"""Queries for train/test splits and cross-validation folds of the profiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from touchline.features import means_with_folds, with_folds, with_split
from touchline.operators.sampling import (
    grouped_folds,
    get_non_empty_folds,
    stable_split,
)
from touchline.operators.scaling import fit_out_of_fold_scaling
from touchline.plans import shared_sql as sql
from touchline.profiles import profile_keys, with_target
from touchline.schema import PROFILE_KEY
from touchline.sources.tables import read_loaded_tables


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the profiles into exactly 80% training and 20% test rows."""
    return with_split(profile_keys(*read_loaded_tables(spark, data_dir)))


def approx_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the profiles approximately 80/20, keeping assignments stable as data is added."""
    return stable_split(profile_keys(*read_loaded_tables(spark, data_dir)), PROFILE_KEY)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the profiles, in key order, to ten folds stratified by label."""
    return with_folds(profile_keys(*read_loaded_tables(spark, data_dir)))


FOLDS_SQL = f"WITH {sql.FOLDS} SELECT * EXCLUDE (target) FROM folds"


def player_grouped_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the profiles to ten stratified folds, keeping each player's profiles in the same fold."""
    return grouped_folds(
        with_target(profile_keys(*read_loaded_tables(spark, data_dir))), "player_id"
    ).drop("target")


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fold's size, class balance and player overlap with its training folds."""
    player_folds = (
        with_target(stratified_folds(spark, data_dir))
        .groupBy("player_id", "fold")
        .agg(count("*").alias("profiles"), F.sum("target").alias("positives"))
        .withColumn("folds", count("*").over(Window.partitionBy("player_id")))
    )
    return player_folds.groupBy("fold").agg(
        F.sum("profiles").alias("profiles"),
        F.sum("positives").alias("positives"),
        count("*").alias("players"),
        count_if(col("folds") > 1).alias("shared_players"),
    )


FOLD_SUMMARY_SQL = f"""
WITH {sql.FOLDS}, shared AS (SELECT player_id FROM folds GROUP BY ALL HAVING count(DISTINCT fold) > 1)
SELECT fold, count(*) AS profiles, sum(target)::BIGINT AS positives, count(DISTINCT player_id) AS players,
       count(DISTINCT player_id) FILTER (player_id IN (FROM shared)) AS shared_players
FROM folds GROUP BY fold
"""


def fold_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each attribute's centre and scale per fold, using only that fold's training rows."""
    means = means_with_folds(*read_loaded_tables(spark, data_dir))
    scaling = fit_out_of_fold_scaling(
        means, "attribute_id", "mean_value", get_non_empty_folds(means)
    )
    return scaling.withColumnRenamed("count", "profiles")


FOLD_SCALING_SQL = f"""
WITH {sql.FOLDS}
SELECT held_out.fold, attribute_id, count(*) AS profiles, avg(mean_value) AS centre,
       CASE WHEN min(mean_value) = max(mean_value) THEN 1 ELSE stddev_pop(mean_value) END AS scale
FROM means JOIN folds USING ({sql.PROFILE_KEY_COLUMNS})
JOIN (SELECT DISTINCT fold FROM folds) held_out ON held_out.fold <> folds.fold
GROUP BY ALL
"""
