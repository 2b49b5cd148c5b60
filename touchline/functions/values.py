"""Scalar predicates and safely quoted column references."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnan
from pyspark.sql.types import DoubleType, FloatType


def quoted(name: str) -> str:
    """Quote a column name for SQL, where an unquoted ``81`` would parse as a number and ``a.b`` as a nested field."""
    return "`" + name.replace("`", "``") + "`"


def to_double_array(names: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles."""
    return expr(f"array({', '.join(map(quoted, names))})").cast("array<double>")


def is_finite(value: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Return null for null input."""
    return F.abs(value) < float("inf")


def is_missing(df: DataFrame, name: str) -> Column:
    """Check whether a value is null or, in a floating-point column, NaN."""
    column = col(quoted(name))
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return column.isNull() | isnan(column)
    return column.isNull()


def null_safe_not_equal(name: str, value: object) -> Column:
    """Build an inequality filter that keeps nulls and supports Parquet predicate pushdown."""
    return col(name).isNull() | (col(name) != value)
