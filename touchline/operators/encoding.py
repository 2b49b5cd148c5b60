"""Label encoding and feature vector helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from touchline.operators.ordering import with_row_number
from touchline.runtime import broadcast_if_small


def fit_label_codes(df: DataFrame, label_col: str) -> DataFrame:
    """Build a lookup table mapping distinct non-null labels to a zero-based ``label_code`` in sorted order.

    Free text has unbounded cardinality, so the lookup table is kept as a DataFrame.
    """
    labels_df = df.select(label_col).filter(col(label_col).isNotNull()).distinct()
    indexed_df = with_row_number(labels_df, [label_col], "label_code", start=0)
    return indexed_df.withColumn("label_code", col("label_code").cast("int"))


def encode_labels(df: DataFrame, label_col: str, lookup_df: DataFrame) -> DataFrame:
    """Add ``label_code`` from a fitted lookup table. Null and unseen labels get a null code."""
    return df.join(broadcast_if_small(lookup_df), label_col, "left").select(
        *df.columns, "label_code"
    )


def as_features(vector: Column, names: Sequence[str]) -> Column:
    """Alias an array column as ``features`` and store the feature names in its metadata."""
    return vector.alias("features", metadata={"feature_names": list(names)})


def feature_names(df: DataFrame) -> list[str]:
    """Return the names stored by ``as_features``, in vector order. They are preserved when writing to Parquet."""
    return list(df.schema["features"].metadata["feature_names"])
