"""Distributed row numbers and running totals.

A window function sends each group to a single task. These operators instead range-partition the data evenly, compute
within each partition, and add an offset from the preceding partitions. Only one row per partition is collected, so
groups may be arbitrarily skewed.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from touchline.functions.arrays import segmented_cumsum
from touchline.operators.joins import join_null_safe
from touchline.runtime import create_local_df, materialize

Order = Sequence[Column | str]


def row_index_in_partition() -> Column:
    """Return the zero-based row index within a partition: the documented lower 33 bits of the monotonic id."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add a bigint column of consecutive, unique row numbers, ordered by ``order_by``."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), output_col: row_index_in_partition()}
        )
    )
    sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=start,
    )
    partition_offset = expr(
        f"get(array({', '.join(f'{offset}L' for offset in offsets)}), _range)"
    )
    return partitioned_df.withColumn(
        output_col, partition_offset + col(output_col)
    ).drop("_range")


def with_running_totals(
    df: DataFrame, groups: Sequence[str], order_by: Order, totals: Mapping[str, str]
) -> DataFrame:
    """Add running sums within each group, ordered by ``order_by`` and including the current row.

    ``totals`` maps each output column to its source column, which must contain non-null integers.
    """
    sorted_df = df.repartitionByRange(*groups, *order_by).sortWithinPartitions(
        *groups, *order_by
    )
    partitioned_df = materialize(sorted_df.withColumn("_range", spark_partition_id()))
    values_df = partitioned_df.withColumns(
        {name: col(source).cast("bigint") for name, source in totals.items()}
    )
    local_sums_df = values_df.mapInArrow(
        partial(_cumsum_batches, groups=["_range", *groups], names=list(totals)),
        values_df.schema,
    )
    offsets_df = broadcast(_compute_partition_offsets(partitioned_df, groups, totals))
    return join_null_safe(
        local_sums_df, offsets_df, ["_range", *groups], "left"
    ).select(
        *df.columns,
        *((col(name) + zeroifnull(f"_carried_{name}")).alias(name) for name in totals),
    )


def _cumsum_batches(
    batches: Iterator[pa.RecordBatch], groups: list[str], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Compute running sums over pre-sorted rows, avoiding the extra shuffle and sort of a window function."""
    last_row: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*last_row, batch])
        codes = np.array(
            [rows[name].dictionary_encode("encode").indices for name in groups]
        )
        starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
        for name in names:
            field_idx = rows.schema.get_field_index(name)
            sums = segmented_cumsum(rows[name].to_numpy(), starts)
            rows = rows.set_column(
                field_idx, rows.schema.field(field_idx), pa.array(sums)
            )
        yield rows[len(last_row) :]
        last_row = [rows[-1:]]


def _compute_partition_offsets(
    df: DataFrame, groups: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Return at most one row per partition: the previous partition's last group and its running totals there."""
    sums_df = df.groupBy("_range", *groups).agg(
        *(F.sum(source).alias(f"_carried_{name}") for name, source in totals.items())
    )
    last_groups = (
        sums_df.groupBy("_range").agg(F.max(struct(*sums_df.columns[1:]))).collect()
    )
    rows, previous_group, offsets = [], None, ()
    for partition_id, last_group in sorted(last_groups, key=lambda row: row[0]):
        group, sums = last_group[: len(groups)], last_group[len(groups) :]
        if previous_group is not None:
            rows.append((partition_id, *previous_group, *offsets))
        offsets = (
            [a + b for a, b in zip(offsets, sums, strict=True)]
            if group == previous_group
            else sums
        )
        previous_group = group
    return create_local_df(df.sparkSession, rows, sums_df.schema)


def with_group_row_number(
    df: DataFrame, groups: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a row number within each group, starting at 1."""
    return with_running_totals(
        df.withColumn("_one", lit(1)), groups, order_by, {output_col: "_one"}
    ).drop("_one")


def top_n_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order, numbered in ``place``. Each task emits only its own top ``n``."""
    row = struct(struct(*order_by).alias("key"), struct("*").alias("row"))
    top_df = (
        df.orderBy(*order_by).limit(n).agg(sort_array(collect_list(row)).alias("rows"))
    )
    return top_df.select(posexplode("rows")).select(
        (col("pos") + 1).alias("place"), "col.row.*"
    )
