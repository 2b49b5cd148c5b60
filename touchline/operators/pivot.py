"""Reshaping between long tables, with one value per row, and wide tables, with one column per code."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    struct,
    try_divide,
    zip_with,
)

from touchline.functions.values import to_double_array, is_missing, quoted
from touchline.runtime import collect_bounded, materialize

# Each code becomes a column. This matches the limit of Spark's built-in pivot.
MAX_COLUMNS = 10_000


def distinct_codes(df: DataFrame, code_col: str) -> list:
    """Return the sorted, distinct, non-missing values of a pivot column."""
    codes_df = df.filter(~is_missing(df, code_col)).select(code_col).distinct()
    return sorted(
        row[0]
        for row in collect_bounded(
            codes_df, MAX_COLUMNS, f"values of {code_col} to become columns"
        )
    )


def pivot_mean(
    df: DataFrame,
    keys: Sequence[str],
    code_col: str,
    value_col: str,
    codes: Sequence | None = None,
) -> DataFrame:
    """Pivot to one row per key and one column of means per code, named after the code.

    Rows with a missing key, code or value are dropped. If omitted, ``codes`` is inferred from the remaining rows.
    """
    valid_df = df.dropna(subset=[*keys, code_col, value_col])
    codes = distinct_codes(valid_df, code_col) if codes is None else list(codes)
    return valid_df.groupBy(*keys).pivot(code_col, codes).agg(avg(value_col))


def collect_to_map(
    df: DataFrame, keys: Sequence[str], code_col: str, value_col: str
) -> DataFrame:
    """Collect each key's codes and values into the map column ``cells``. Codes must be unique per key."""
    return df.groupBy(*keys).agg(
        map_from_entries(collect_list(struct(code_col, value_col))).alias("cells")
    )


def pivot_wide(
    df: DataFrame,
    keys: Sequence[str],
    code_col: str,
    value_col: str,
    codes: Sequence[int] | None,
) -> DataFrame:
    """Pivot to one column per integer code using ``collect_to_map``. If None, ``codes`` is inferred from the maps."""
    map_df = collect_to_map(df, keys, code_col, value_col)
    if codes is None:
        map_df = materialize(map_df)
        codes = distinct_codes(
            map_df.select(explode(map_keys("cells")).alias(code_col)), code_col
        )
    return map_df.selectExpr(
        *map(quoted, keys), *(f"cells[{code}L] AS `{code}`" for code in codes)
    )


def totals_by_code(code_col: str, value_col: str, codes: Sequence[int]) -> list[Column]:
    """Build the ``sums`` and ``counts`` aggregates: arrays with one element per integer code. Values must be non-null.

    Unlike a pivot, which shuffles one row per group and code, these pre-aggregate each group into one row before the
    shuffle. The results can be merged later, and they support streaming.
    """
    sums = [f"sum(if({code_col} = {code}L, {value_col}, 0D))" for code in codes]
    return _build_totals_columns(
        sums, [f"count_if({code_col} = {code}L)" for code in codes]
    )


def added_totals(codes: Sequence[int]) -> list[Column]:
    """Build aggregates that sum the arrays from ``totals_by_code`` element-wise."""
    return _build_totals_columns(
        *(
            [f"sum({name}[{idx}])" for idx in range(len(codes))]
            for name in ("sums", "counts")
        )
    )


def _build_totals_columns(sums: Sequence[str], counts: Sequence[str]) -> list[Column]:
    return [
        expr(f"array({', '.join(sums)})").cast("array<double>").alias("sums"),
        expr(f"array({', '.join(counts)})").cast("array<bigint>").alias("counts"),
    ]


def means_by_code(
    totals_df: DataFrame, keep_cols: Sequence[str], codes: Sequence[int]
) -> DataFrame:
    """Return ``keep_cols`` and one mean column named after each code. The mean is null if the code has no values."""
    # Use one array operation, since a division per code would generate a method too long for the JIT compiler.
    means_df = totals_df.select(
        *keep_cols, zip_with("sums", "counts", try_divide).alias("_means")
    )
    return means_df.select(
        *keep_cols,
        *(expr(f"get(_means, {idx}) AS `{code}`") for idx, code in enumerate(codes)),
    )


def unpivot(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot numeric ``columns`` to one row per non-null value, along with its source column name."""
    names = lit(list(columns)).cast("array<string>")
    return (
        df.select(*keys, posexplode(to_double_array(columns)).alias("_slot", value_col))
        .filter(col(value_col).isNotNull())
        .select(*keys, get(names, col("_slot")).alias(name_col), value_col)
    )
