"""Fixed-point aggregates for means that do not depend on row count or summation order.

Summed as doubles, three ratings of 56.1 and five ratings of 56.1 give means that differ in the last bit, so ties get
different ranks. Each value is therefore split losslessly into whole units of 0.0001, which doubles sum exactly up to a
total of 900 billion points, and a remainder, which is 0 for values with up to four decimal places.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, when

TOTAL_COLUMNS = ("value_count", "value_units", "value_rest")
_FIXED_POINT_SCALE = 10_000.0
_MAX_FIXED_POINT_VALUE = 1e11


def split_fixed_point(value_col: str) -> tuple[Column, Column]:
    """Split a finite value into fixed-point units and a remainder."""
    units = when(
        F.abs(value_col) < _MAX_FIXED_POINT_VALUE,
        rint(col(value_col) * _FIXED_POINT_SCALE),
    ).otherwise(0.0)
    return units, col(value_col) - units / _FIXED_POINT_SCALE


def aggregate_totals(value_col: str, weight_col: str | None = None) -> list[Column]:
    """Build the ``TOTAL_COLUMNS`` aggregates for a column of finite values, optionally weighted by ``weight_col``."""
    return _weighted_sums([lit(1), *split_fixed_point(value_col)], weight_col)


def merge_totals(weight_col: str | None = None) -> list[Column]:
    """Build aggregates that sum the partial totals in ``TOTAL_COLUMNS``, optionally weighted by ``weight_col``."""
    return _weighted_sums([col(name) for name in TOTAL_COLUMNS], weight_col)


def mean_from_totals(output_col: str = "mean_value") -> Column:
    """Compute the mean from a row's ``TOTAL_COLUMNS``."""
    count, units, remainder = map(col, TOTAL_COLUMNS)
    return (units / (count * _FIXED_POINT_SCALE) + remainder / count).alias(output_col)


def _weighted_sums(exprs: list[Column], weight_col: str | None) -> list[Column]:
    weighted = (expr * col(weight_col) if weight_col else expr for expr in exprs)
    return [
        F.sum(expr).alias(name)
        for name, expr in zip(TOTAL_COLUMNS, weighted, strict=True)
    ]
