"""Queries that measure how well ratings alone, without a model, separate the highlighted and average classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.features import means_with_folds
from touchline.operators import metrics
from touchline.plans import shared_sql as sql
from touchline.profiles import (
    attribute_means,
    labelled_points,
    overall_points,
    with_target,
)
from touchline.sources.tables import read_loaded_tables

# Middle step of the rating scale. Means above this threshold are classified as highlighted.
SCORE_THRESHOLD = 56
_ATTRIBUTE_AND_FOLD = ("attribute_id", "fold")


def _attribute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_target(
        attribute_means(*read_loaded_tables(spark, data_dir))
    ).withColumnRenamed("mean_value", "score")


def _attribute_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat each attribute as a threshold classifier and return its score, prediction and fold for each profile."""
    scores = with_target(
        means_with_folds(*read_loaded_tables(spark, data_dir))
    ).withColumnRenamed("mean_value", "score")
    return scores.withColumn("prediction", (col("score") > SCORE_THRESHOLD).cast("int"))


_RULES_CTE = f"""{sql.FOLDS}, rules AS (
    SELECT *, mean_value AS score, (mean_value > 56)::INT AS prediction
    FROM means JOIN folds USING ({sql.PROFILE_KEY_COLUMNS}, target)
)"""


def metric_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per attribute and fold."""
    return metrics.roc_auc(_attribute_predictions(spark, data_dir), _ATTRIBUTE_AND_FOLD)


ATTRIBUTE_ROC_AUC_SQL = (
    f"WITH {_RULES_CTE} {sql.build_roc_auc_query('rules', 'attribute_id, fold')}"
)


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, F1, precision, recall and accuracy at ``SCORE_THRESHOLD`` per attribute and fold."""
    return metrics.confusion_metrics(
        _attribute_predictions(spark, data_dir), _ATTRIBUTE_AND_FOLD
    )


ATTRIBUTE_CONFUSION_SQL = (
    f"WITH {_RULES_CTE} {sql.build_confusion_query('rules', 'attribute_id, fold')}"
)


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each attribute's metrics across folds and format them as report lines."""
    values = metrics.metric_values(
        metrics.all_metrics(
            _attribute_predictions(spark, data_dir), _ATTRIBUTE_AND_FOLD
        )
    )
    return metrics.mean_over_folds(values, "attribute_id").filter(col("folds") > 0)


SCORE_REPORT_SQL = f"""
WITH per_fold AS (
    SELECT attribute_id, roc_auc, f1, "precision", recall, accuracy
    FROM ({ATTRIBUTE_ROC_AUC_SQL}) JOIN ({ATTRIBUTE_CONFUSION_SQL}) USING (attribute_id, fold)
)
SELECT attribute_id, metric, count(*)::INT AS folds, avg(score) AS mean_score,
       concat(metric, ': ', round_even(round(mean_score * 10000, 8), 0) / 10000, ' (', attribute_id, ')') AS report
FROM (UNPIVOT per_fold ON COLUMNS(* EXCLUDE (attribute_id)) INTO NAME metric VALUE score)
GROUP BY attribute_id, metric
"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each attribute's ROC AUC across all profiles, using sketches to avoid sorting the scores."""
    return metrics.approximate_roc_auc(
        _attribute_scores(spark, data_dir), ["attribute_id"]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves of the overall rating, for threshold selection."""
    overall_ratings = overall_points(*read_loaded_tables(spark, data_dir))
    return metrics.roc_curve(
        with_target(overall_ratings).withColumnRenamed("overall", "score")
    )


ROC_CURVE_SQL = f"""
WITH {sql.PROFILES}, curve AS (
    SELECT DISTINCT dense_rank() OVER best AS place, overall AS threshold,
           (sum(target) OVER best)::BIGINT AS tp, (sum(1 - target) OVER best)::BIGINT AS fp
    FROM profiles WINDOW best AS (ORDER BY overall DESC)
)
SELECT *, tp / nullif(max(tp) OVER (), 0) AS recall, fp / nullif(max(fp) OVER (), 0) AS false_positive_rate,
       tp / (tp + fp) AS "precision"
FROM curve
"""


def best_gini_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating threshold with the largest decrease in Gini impurity for each attribute."""
    best_splits = metrics.best_cut_offs(
        _attribute_scores(spark, data_dir), "attribute_id"
    )
    return best_splits.withColumnsRenamed(
        {"below": "profiles_below", "above": "profiles_above"}
    )


BEST_GINI_SPLITS_SQL = f"""
WITH {sql.PROFILES}, cuts AS (
    SELECT attribute_id, (mean_value + lead(mean_value) OVER rising) / 2 AS threshold,
           sum(count(*)) OVER rising AS below, sum(count(*)) OVER whole AS total,
           sum(sum(target)) OVER rising AS positives_below, sum(sum(target)) OVER whole AS positives
    FROM means GROUP BY attribute_id, mean_value
    WINDOW whole AS (PARTITION BY attribute_id), rising AS (PARTITION BY attribute_id ORDER BY mean_value)
), gains AS (
    SELECT *, positives / total AS p, positives_below / below AS l,
           (positives - positives_below) / (total - below) AS r,
           2 * p * (1 - p) - (below * 2 * l * (1 - l) + (total - below) * 2 * r * (1 - r)) / total AS gini_decrease
    FROM cuts WHERE threshold IS NOT NULL
    QUALIFY gini_decrease >= max(gini_decrease) OVER (PARTITION BY attribute_id) - 1e-12
)
SELECT attribute_id, threshold, gini_decrease, below::BIGINT AS profiles_below,
       (total - below)::BIGINT AS profiles_above
FROM gains QUALIFY row_number() OVER (PARTITION BY attribute_id ORDER BY threshold) = 1
"""


def scout_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per scout and attribute to measure how well a scout's ratings predict their own verdicts."""
    ratings, verdicts = (
        df.filter(col("evaluator_id").isNotNull())
        for df in read_loaded_tables(spark, data_dir)
    )
    scores = with_target(labelled_points(ratings, verdicts)).withColumnRenamed(
        "attribute_value", "score"
    )
    return metrics.roc_auc(scores, ["evaluator_id", "attribute_id"], weight="copies")


SCOUT_ROC_AUC_SQL = f"""
WITH {sql.PROFILES}, cases AS (SELECT *, attribute_value AS score FROM points WHERE evaluator_id IS NOT NULL)
{sql.build_roc_auc_query("cases", "evaluator_id, attribute_id")}
"""
