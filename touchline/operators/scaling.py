"""Z-score standardization: subtract the mean and divide by the population standard deviation."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    sqrt,
    var_pop,
    when,
    zip_with,
)

from touchline.functions.values import to_double_array
from touchline.operators.pivot import MAX_COLUMNS, unpivot
from touchline.runtime import broadcast_if_small, collect_bounded, create_local_df

# Means of identical values can differ by floating-point error, which scaling must not amplify.
_ROUNDING_TOLERANCE = 1e-13


def _moments(df: DataFrame, groups: Sequence[str], value_col: str) -> DataFrame:
    return df.groupBy(*groups).agg(
        count(value_col).alias("count"),
        avg(value_col).alias("mean"),
        var_pop(value_col).alias("variance"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )


def _centre_and_scale(moments: DataFrame, groups: Sequence[str]) -> DataFrame:
    is_constant = (col("high") - col("low") <= _ROUNDING_TOLERANCE * F.abs("low")) | (
        col("variance") == 0
    )
    return moments.select(
        *groups,
        "count",
        when(is_constant, col("low")).otherwise(col("mean")).alias("centre"),
        when(is_constant, 1.0).otherwise(sqrt("variance")).alias("scale"),
    )


def fit_scaling_by_group(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute ``count``, ``centre`` and ``scale`` per group. Constant groups get a scale of 1."""
    return _centre_and_scale(_moments(df, [group_col], value_col), [group_col])


def fit_out_of_fold_scaling(
    df: DataFrame, group_col: str, value_col: str, folds: Sequence[int]
) -> DataFrame:
    """Compute per-group scaling parameters for each of ``folds``, using only rows from the other folds.

    The input is scanned once. Moments are pooled from the other folds rather than subtracted from a total,
    so an outlier cannot leak into its own fold's parameters, even through rounding error.
    """
    out_of_fold_moments = (
        _moments(df, ["fold", group_col], value_col)
        .withColumnRenamed("fold", "source_fold")
        .withColumn("fold", explode(lit(list(folds)).cast("array<int>")))
        .filter(col("fold") != col("source_fold"))
    )
    window = Window.partitionBy("fold", group_col)
    pooled_mean = F.sum(col("count") * col("mean")).over(window) / F.sum("count").over(
        window
    )
    mean_squared_deviation = col("variance") + (col("mean") - col("pooled_mean")) ** 2
    pooled_moments = (
        out_of_fold_moments.withColumn("pooled_mean", pooled_mean)
        .groupBy("fold", group_col)
        .agg(
            (F.sum(col("count") * mean_squared_deviation) / F.sum("count")).alias(
                "variance"
            ),
            F.sum("count").alias("count"),
            first("pooled_mean").alias("mean"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    return _centre_and_scale(pooled_moments, ["fold", group_col])


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding the fitted (centre, scale) per column of a wide table. All-null columns are skipped."""

    scaling: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit a scaler on the non-null values of each column."""
        long_df = unpivot(df, [], columns, "column_name", "value")
        return cls._of(
            fit_scaling_by_group(long_df, "column_name", "value").collect(), columns
        )

    @classmethod
    def fit_folds(
        cls, df: DataFrame, columns: Sequence[str], folds: Sequence[int]
    ) -> dict[int, "Scaler"]:
        """Fit one scaler per fold, using only rows from the other folds."""
        long_df = unpivot(df, ["fold"], columns, "column_name", "value")
        rows = fit_out_of_fold_scaling(long_df, "column_name", "value", folds).collect()
        return {
            fold: cls._of((row for row in rows if row.fold == fold), columns)
            for fold in folds
        }

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Scaler":
        """Load a scaler from a DataFrame produced by ``to_frame``."""
        rows = sorted(
            collect_bounded(df, MAX_COLUMNS, "scaled columns"),
            key=lambda row: row.ordinal,
        )
        return cls._of(rows, [row.column_name for row in rows])

    @classmethod
    def _of(cls, rows: Iterable[Row], columns: Sequence[str]) -> "Scaler":
        params_by_column = {row.column_name: (row.centre, row.scale) for row in rows}
        return cls(
            {
                name: params_by_column[name]
                for name in columns
                if name in params_by_column
            }
        )

    @property
    def columns(self) -> list[str]:
        """The fitted column names, in order."""
        return list(self.scaling)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the scaling parameters to a DataFrame for saving."""
        rows = [
            (i, name, *params)
            for i, (name, params) in enumerate(self.scaling.items(), start=1)
        ]
        return create_local_df(
            spark, rows, "ordinal int, column_name string, centre double, scale double"
        )

    def scores(self) -> Column:
        """Return the z-scores of the fitted columns as an array column."""
        pairs = ", ".join(
            f"(double('{centre!r}'), double('{scale!r}'))"
            for centre, scale in self.scaling.values()
        )
        params = expr(f"array({pairs})").cast(
            "array<struct<centre: double, scale: double>>"
        )
        return zip_with(
            to_double_array(self.columns),
            params,
            lambda value, p: _z_score(value, p.centre, p.scale),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its z-score."""
        z_scores = {
            name: expr(f"get(_scores, {index})")
            for index, name in enumerate(self.columns)
        }
        return (
            df.withColumn("_scores", self.scores())
            .withColumns(z_scores)
            .drop("_scores")
        )


def with_z_score(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Add a ``z_score`` column to a long-format table, standardizing within each group. ``df`` is scanned twice."""
    joined = df.join(
        broadcast_if_small(fit_scaling_by_group(df, group_col, value_col)), group_col
    )
    return joined.select(
        *df.columns,
        _z_score(col(value_col), col("centre"), col("scale")).alias("z_score"),
    )


def _z_score(value: Column, centre: Column, scale: Column) -> Column:
    """Return the z-score, or 0 for nulls (mean imputation) and values within rounding tolerance of the centre."""
    return when(
        F.abs(value - centre) > _ROUNDING_TOLERANCE * F.abs(centre),
        (value - centre) / scale,
    ).otherwise(0.0)
