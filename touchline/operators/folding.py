"""Totals per key and code, packed into one row of arrays per key: the codes and each of ``means.TOTAL_COLUMNS``.

Rows are pre-aggregated in bounded batches, so memory use is independent of partition size and even a hot key produces
only one row per batch. A key may have rows from several batches, whose partial totals can be summed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline

from touchline.functions.arrays import (
    coalesce_batches,
    dense_rank_values,
    find_run_starts,
    to_lists,
)
from touchline.functions.means import TOTAL_COLUMNS, split_fixed_point, merge_totals


def pack_values(
    df: DataFrame, keys: Sequence[str], code_col: str, value_col: str
) -> DataFrame:
    """Pre-aggregate rows into packed totals. Each row must have a non-null integer code and a finite value."""
    units, remainder = split_fixed_point(value_col)
    fixed_point_df = df.select(
        *keys, code_col, units.alias("_units"), remainder.alias("_rest")
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            totals = (
                np.ones(len(batch), np.int64),
                batch["_units"].to_numpy(),
                batch["_rest"].to_numpy(),
            )
            yield from _build_packed_batches(
                batch.select(keys),
                np.arange(len(batch)),
                code_col,
                batch[code_col].to_numpy(),
                totals,
            )

    dtypes = dict(
        zip(
            (code_col, *TOTAL_COLUMNS),
            (dict(df.dtypes)[code_col], "bigint", "double", "double"),
            strict=True,
        )
    )
    arrays_ddl = ", ".join(f"{name} array<{dtype}>" for name, dtype in dtypes.items())
    return fixed_point_df.mapInArrow(
        aggregate_batches, f"{df.select(*keys).schema.toDDL()}, {arrays_ddl}"
    )


def reaggregate_packed(
    packed_df: DataFrame, keys: Sequence[str], code_col: str, weight_col: str
) -> DataFrame:
    """Re-aggregate packed rows by different keys, counting each row ``weight_col`` times."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            row_idx = batch[code_col].value_parent_indices().to_numpy()
            weight = batch[weight_col].to_numpy()[row_idx]
            totals = [
                batch[name].flatten().to_numpy() * weight for name in TOTAL_COLUMNS
            ]
            yield from _build_packed_batches(
                batch.select(keys),
                row_idx,
                code_col,
                batch[code_col].flatten().to_numpy(),
                totals,
            )

    input_df = packed_df.select(*keys, code_col, *TOTAL_COLUMNS, weight_col)
    return input_df.mapInArrow(aggregate_batches, input_df.drop(weight_col).schema)


def unpack_totals(
    packed_df: DataFrame, keys: Sequence[str], code_col: str, num_partitions: int
) -> DataFrame:
    """Unpack and merge partial totals into the final ``TOTAL_COLUMNS`` per key and code, partitioned by key."""
    exploded_df = packed_df.repartition(num_partitions, *keys).select(
        *keys, inline(arrays_zip(code_col, *TOTAL_COLUMNS))
    )
    return exploded_df.groupBy(*keys, code_col).agg(*merge_totals())


def _build_packed_batches(
    keys: pa.RecordBatch,
    row_idx: np.ndarray,
    code_col: str,
    codes: np.ndarray,
    totals: Sequence[np.ndarray],
) -> list[pa.RecordBatch]:
    """Build one packed row per distinct key. ``row_idx`` maps each code and its totals to a row of ``keys``."""
    indexed_keys = pa.table(keys).append_column("_row", pa.array(np.arange(len(keys))))
    groups = indexed_keys.group_by(keys.column_names, use_threads=False).aggregate(
        [("_row", "list")]
    )
    group_rows, group_idx = groups["_row_list"].combine_chunks(), np.empty(
        len(keys), np.int64
    )
    group_idx[group_rows.flatten().to_numpy()] = (
        group_rows.value_parent_indices().to_numpy()
    )

    unique_codes, rank = dense_rank_values(codes)
    composite_key = group_idx[row_idx] * len(unique_codes) + rank
    order = composite_key.argsort()
    starts = find_run_starts(composite_key[order])
    group_idx, rank = np.divmod(composite_key[order[starts]], len(unique_codes))
    columns = unique_codes[rank], *(
        np.add.reduceat(total[order], starts) for total in totals
    )
    list_arrays = (to_lists(column, np.bincount(group_idx)) for column in columns)
    key_cols = keys.column_names
    return pa.table(
        [*groups.select(key_cols).columns, *list_arrays],
        [*key_cols, code_col, *TOTAL_COLUMNS],
    ).to_batches()
