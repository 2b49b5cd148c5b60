"""Medians and quantiles of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx, spark_partition_id, when

from touchline.operators.ordering import with_running_totals
from touchline.runtime import broadcast_if_small, materialize

# The sketch's relative rank error is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000
_SKETCHES_PER_GROUP = 8


def group_for_sketches(
    df: DataFrame, groups: Sequence[str], num_partitions: int
) -> GroupedData:
    """Group rows for ``approximate_quantiles`` so that only a few partitions build a sketch for each group.

    A sketch stays small regardless of input size, but merging sketches barely compresses them. With one sketch per
    partition, the merging task would hold a fraction of all values, and its runtime would grow quadratically.
    """
    return df.repartition(
        num_partitions, *groups, spark_partition_id() % _SKETCHES_PER_GROUP
    ).groupBy(*groups)


def approximate_quantiles(
    value_col: Column | str, probabilities: Sequence[float]
) -> Column:
    """Build an aggregate of the approximate quantile at each probability. Each result is one of the input values."""
    probability_array = expr(
        f"array({', '.join(f'{float(p)!r}D' for p in probabilities)})"
    )
    return percentile_approx(value_col, probability_array, _SKETCH_ACCURACY)


def mean_and_median(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute ``mean_value`` and the exact ``median_value`` for each non-null group from its value counts."""
    counts_df = materialize(
        df.filter(col(value_col).isNotNull()).groupBy(group_col, value_col).count()
    )
    sizes_df = broadcast_if_small(
        counts_df.groupBy(group_col).agg(F.sum("count").alias("size"))
    )
    cumulative_df = with_running_totals(
        counts_df, [group_col], [value_col], {"so_far": "count"}
    ).join(sizes_df, group_col)
    lower_median = F.min(when(2 * col("so_far") >= col("size"), col(value_col)))
    upper_median = F.min(when(2 * col("so_far") > col("size"), col(value_col)))
    return cumulative_df.groupBy(group_col).agg(
        (F.sum(col(value_col) * col("count")) / F.sum("count")).alias("mean_value"),
        ((lower_median + upper_median) / 2).alias("median_value"),
    )
