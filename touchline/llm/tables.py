"""Read corpus tables, stored as ``NAME.parquet`` in one directory, and locate tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return a tokenizer's path in ``directory`` (default: ``$TOKENIZER_DIR``). Only the driver needs access to it."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name
