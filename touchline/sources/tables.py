"""Readers for the input tables, each stored as a ``NAME.parquet`` file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.schema import TABLES

# Input bytes per micro-batch, so that a large backlog is processed and committed incrementally.
BATCH_BYTES = 16 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``schema.TABLES`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_loaded_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the previously loaded ratings and verdicts."""
    return read_table(spark, data_dir, "ratings"), read_table(
        spark, data_dir, "verdicts"
    )


def read_raw_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw lines of the rating and verdict exports."""
    return read_table(spark, data_dir, "rating_lines"), read_table(
        spark, data_dir, "verdict_lines"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream, including files that are added later."""
    # The file stream source rejects a single file path, but accepts a glob that matches a file or a directory.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(TABLES[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
