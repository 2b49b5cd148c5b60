"""Two-sample comparison and inter-rater agreement statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    try_divide,
    var_samp,
    when,
)

from touchline.operators.ordering import with_running_totals
from touchline.runtime import broadcast_if_small, materialize


def compare_samples(group_col: str, value_col: str, **samples: DataFrame) -> DataFrame:
    """Compare two named samples per non-null group, returning ``NAME_count``, ``NAME_mean`` and ``ks_distance``.

    The Kolmogorov-Smirnov distance is exact, and null if a sample lacks the group. Groups need not fit in one task.
    """
    first_df, second_df = (
        df.select(group_col, value_col, lit(name).alias("sample"))
        for name, df in samples.items()
    )
    count_exprs = (count_if(col("sample") == name).alias(name) for name in samples)
    counts_df = materialize(
        first_df.unionByName(second_df).groupBy(group_col, value_col).agg(*count_exprs)
    )
    summary_df = broadcast_if_small(
        counts_df.groupBy(group_col).agg(
            *(F.sum(name).alias(f"{name}_count") for name in samples),
            *(
                try_divide(F.sum(col(name) * col(value_col)), F.sum(name)).alias(
                    f"{name}_mean"
                )
                for name in samples
            ),
        )
    )
    ecdfs = [try_divide(f"{name}_so_far", f"{name}_count") for name in samples]
    return (
        with_running_totals(
            counts_df,
            [group_col],
            [value_col],
            {f"{name}_so_far": name for name in samples},
        )
        .join(summary_df, group_col)
        .groupBy(*summary_df.columns)
        .agg(F.max(F.abs(ecdfs[0] - ecdfs[1])).alias("ks_distance"))
    )


def krippendorff_alpha(
    ratings_df: DataFrame, item_col: str, case_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute Krippendorff's ``alpha`` for interval data per item, from one row per item, case and rater.

    Only cases with at least two ratings are included. ``alpha`` is 1 minus the ratio of within-case variance to total
    variance, or null if all ratings are equal. Both variances are derived from per-case moments.
    """
    size = col("size")
    mean = col("mean")
    variance = col("variance")
    case_stats_df = materialize(
        ratings_df.groupBy(item_col, *case_cols)
        .agg(
            count("*").alias("size"),
            avg(value_col).alias("mean"),
            var_samp(value_col).alias("variance"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
        )
        .filter(size > 1)
    )
    item_means_df = broadcast_if_small(
        case_stats_df.groupBy(item_col).agg(
            (F.sum(size * mean) / F.sum(size)).alias("centre")
        )
    )
    sum_squares = F.sum((size - 1) * variance + size * (mean - col("centre")) ** 2)
    return (
        case_stats_df.join(item_means_df, item_col)
        .groupBy(item_col)
        .agg(
            count("*").alias("cases"),
            F.sum(size).alias("opinions"),
            (F.sum(size * variance) / F.sum(size)).alias("within_variance"),
            when(F.min("low") < F.max("high"), sum_squares / (F.sum(size) - 1))
            .otherwise(0.0)
            .alias("total_variance"),
        )
        .withColumn("alpha", 1 - try_divide("within_variance", "total_variance"))
    )
