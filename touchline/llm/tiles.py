"""Partition pairwise comparisons within groups of any size into bounded tiles, without enumerating the pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from touchline.runtime import broadcast_if_small

TILE_KEYS = ("group", "low_block", "high_block")


def replicate_to_tiles(
    members: DataFrame, load: Column, block_load: int, settled: Column
) -> DataFrame:
    """Replicate each ``node`` of a ``group`` to its tiles, adding ``block``, ``low_block`` and ``high_block``.

    Each group is hash-partitioned into blocks with a total load of about ``block_load``. A tile compares the rows of
    its ``low_block`` with those of its ``high_block``, so each pair is covered by exactly one tile. The exception is
    pairs in which both members are ``settled``, which need no comparison. A group that fits in one block is one tile.
    """
    block_counts = (
        members.groupBy("group")
        .agg(
            F.sum(load).alias("load"),
            F.sum(when(settled, load).otherwise(0)).alias("settled_load"),
        )
        .filter(col("load") > block_load)
        .select(
            "group",
            ceil((col("load") - col("settled_load")) / block_load).alias("open_blocks"),
            ceil(col("settled_load") / block_load).alias("settled_blocks"),
        )
    )
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    node_hash = xxhash64("node")
    is_single_block = open_blocks.isNull()
    block = when(is_single_block, 0).when(
        settled, open_blocks + pmod(node_hash, settled_blocks)
    )
    num_tiles = (
        when(is_single_block, 1)
        .when(settled, open_blocks)
        .otherwise(open_blocks + settled_blocks)
    )
    return (
        members.join(broadcast_if_small(block_counts), "group", "left")
        .filter(num_tiles > 0)
        .withColumn("block", block.otherwise(pmod(node_hash, open_blocks)))
        .withColumn("partner", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("open_blocks", "settled_blocks", "partner")
    )
