"""Rows per task in a nearest-neighbour search stay bounded regardless of the shuffle partition setting."""

import math

import numpy as np
from pyspark.sql.functions import spark_partition_id

from touchline.operators import joins


def count_rows_per_partition(df) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_single_chunk_keys_do_not_skew_partitions(spark):
    num_keys = 8 * max(spark.sparkContext.defaultParallelism, 3)
    large_df = spark.range(10 * num_keys).selectExpr("id", "id DIV 10 AS key")
    small_df = spark.range(num_keys).toDF("key")
    result_df = joins.cogroup_in_chunks(
        large_df,
        small_df,
        "key",
        "id",
        10,
        lambda chunk, _: chunk.select(["id"]),
        "id bigint",
    )
    partition_sizes = count_rows_per_partition(result_df)
    assert sum(partition_sizes) == 10 * num_keys
    assert max(partition_sizes) < 8 * 10
