"""Joins for nullable or skewed keys."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    log,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from touchline.runtime import broadcast_if_small, repartition_and_group

_CHUNKS_PER_MAP_TASK = 2


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe key equality.

    This remains an equi-join without a hint, so Spark can broadcast a side that is small at runtime, and otherwise
    split skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``keys_df``. If the key set is small, ``df`` is not shuffled.

    If the first key is a bigint, range predicates are pushed down to the scan for data skipping on sorted tables.
    """
    distinct_keys_df = broadcast_if_small(keys_df.select(*keys).distinct())
    first_key = col(keys[0])
    if distinct_keys_df.dtypes[0][1] == "bigint":
        predicates = (
            first_key.between(low, high)
            for low, high in _get_key_ranges(distinct_keys_df, keys[0])
        )
        df = df.filter(reduce(or_, predicates, first_key.isNull()))
    return join_null_safe(df, distinct_keys_df, keys, "left_semi")


def _get_key_ranges(df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return a few ranges covering all non-null keys: narrow near the maximum key, and wider further from it."""
    max_key = df.agg(F.max(key)).first()[0]
    bucket = floor(log(16.0, lit(max_key).cast("double") - col(key) + 1))
    ranges_df = (
        df.filter(col(key).isNotNull()).groupBy(bucket).agg(F.min(key), F.max(key))
    )
    return [(low, high) for _, low, high in ranges_df.collect()]


def repartition_for_replication(df: DataFrame, num_chunks: int) -> DataFrame:
    """Repartition rows before replicating them to many chunks, since tasks buffer wide shuffle output in memory."""
    spark = df.sparkSession
    num_partitions = num_chunks // _CHUNKS_PER_MAP_TASK
    return (
        df.repartition(num_partitions)
        if num_partitions > spark.sparkContext.defaultParallelism
        else df
    )


def cogroup_in_chunks(
    large_df: DataFrame,
    small_df: DataFrame,
    key: str,
    salt_col: str,
    chunk_rows: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """For each key, apply ``func(chunk of large_df, all of small_df)`` to chunks of about ``chunk_rows`` rows.

    ``small_df`` must have a bounded number of rows per key. ``large_df`` may be skewed: it is salted by ``salt_col``
    into as many chunks as each key needs, and ``small_df`` is replicated for each chunk. There are at least as many
    tasks as chunks, so that many small keys do not overload a single task.
    """
    chunks_df = broadcast_if_small(
        large_df.groupBy(key).agg(ceil(count("*") / chunk_rows).alias("_chunks"))
    )
    num_chunks, num_keys = chunks_df.agg(
        zeroifnull(F.sum("_chunks")), count("*")
    ).first()
    small_df = repartition_for_replication(small_df, num_chunks - num_keys)
    salted_df = large_df.join(chunks_df, key).withColumn(
        "_chunk", pmod(xxhash64(salt_col), col("_chunks"))
    )
    replicated_df = small_df.join(chunks_df, key).withColumn(
        "_chunk", explode(sequence(lit(0), col("_chunks") - 1))
    )
    # Both sides may derive from the same table; re-aliasing avoids ambiguous column references.
    sides = (salted_df, replicated_df.toDF(*replicated_df.columns))
    left, right = (
        repartition_and_group(side.drop("_chunks"), key, "_chunk", min_tasks=num_chunks)
        for side in sides
    )
    return left.cogroup(right).applyInArrow(func, schema)
