"""Streaming queries that process all available input and return the current result.

When rerun with the same ``folder``, each query resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.scoring import Scorer
from touchline.models import Logistic
from touchline.plans import shared_sql as sql
from touchline.runtime import run_in_parallel, new_scratch_path
from touchline.sources.exports import RATING_EXPORT, VERDICT_EXPORT
from touchline.sources.tables import read_loaded_tables, stream_table
from touchline.streaming.counts import PositionCounts
from touchline.streaming.intake import ExportIntake
from touchline.streaming.labels import LabelledRatings
from touchline.streaming.means import RunningMeans
from touchline.streaming.scores import RunningScores


def stream_export_intake(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest both exports incrementally and return daily counts of skipped, accepted and rejected lines."""
    intake = ExportIntake(spark, folder or new_scratch_path(spark, "intake"))
    exports = (RATING_EXPORT, VERDICT_EXPORT)
    run_in_parallel(
        spark,
        lambda export: intake.run(export, stream_table(spark, data_dir, export.table)),
        exports,
    )
    return intake.daily_counts()


DAILY_INTAKE_SQL = f"""
WITH {sql.DELIVERED_RATINGS}, {sql.DELIVERED_VERDICTS}
SELECT source_table, make_timestamp(epoch_us(delivered_at))::DATE AS delivery_date, count(DISTINCT file_name) AS files,
       count(*) FILTER (status = 'skipped') AS skipped, count(*) FILTER (status = 'accepted') AS accepted,
       count(*) FILTER (status LIKE 'bad%') AS rejected
FROM (FROM checked_ratings UNION ALL FROM checked_verdicts) GROUP BY ALL
"""


def stream_position_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain running counts of ratings, missing values and assessments per position."""
    counts = PositionCounts(spark, folder or new_scratch_path(spark, "positions"))
    counts.run(stream_table(spark, data_dir, "ratings"))
    return counts.read()


POSITION_TOTALS_SQL = """
SELECT position_id, count(*) AS row_count,
       count(*) FILTER (attribute_value IS NULL OR isnan(attribute_value)) AS missing_values,
       count(DISTINCT analysis_id) AS analyses
FROM ratings WHERE position_id IS NOT NULL GROUP BY ALL
"""


def stream_attach_labels(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join the rating and verdict streams, regardless of arrival order."""
    labelled = LabelledRatings(spark, folder or new_scratch_path(spark, "labelled"))
    labelled.run(
        stream_table(spark, data_dir, "ratings"),
        stream_table(spark, data_dir, "verdicts"),
    )
    return labelled.read()


def stream_group_mean(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update each profile's attribute means from the rating and verdict streams."""
    means = RunningMeans(spark, folder or new_scratch_path(spark, "means"))
    means.run(
        stream_table(spark, data_dir, "ratings"),
        stream_table(spark, data_dir, "verdicts"),
    )
    return means.read()


def stream_score_players(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rescore each outfield player with a saved logistic model as new ratings arrive."""
    folder = folder or new_scratch_path(spark, "scores")
    scorer = Scorer.fit_once(
        *read_loaded_tables(spark, data_dir), Logistic(), f"{folder}/scorer"
    )
    scores = RunningScores(spark, folder)
    scores.run(scorer, stream_table(spark, data_dir, RATING_EXPORT.table))
    return scores.read()
