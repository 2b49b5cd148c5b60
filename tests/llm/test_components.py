import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.support import reference_components
from touchline.llm.components import connected_components, local_connected_components
from touchline.llm.tiles import replicate_to_tiles
from touchline.runtime import create_local_df


@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_local_connected_components_match_reference(edges):
    nodes, component_ids = local_connected_components(
        *np.array(edges, int).reshape(-1, 2).T
    )
    assert dict(zip(nodes, component_ids, strict=True)) == reference_components(
        nodes, edges
    )


@pytest.mark.parametrize("task_links", [0, 1000])
def test_chain_and_star_components_are_labelled_with_min_node(spark, task_links):
    shuffled = random.Random(1).sample(range(100, 120), 20)
    edges = [
        *((n, n + 1) for n in range(16)),
        *zip(shuffled, shuffled[1:]),
        *((999, n) for n in range(500, 900)),
    ]
    result_df = connected_components(
        create_local_df(spark, edges, "node bigint, other bigint"), task_links
    )
    assert dict(result_df.collect()) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_each_unsettled_pair_is_compared_in_exactly_one_bounded_tile(spark):
    members_df = spark.range(123).select(
        col("id").alias("node"), (col("id") < 120).cast("long").alias("group")
    )
    tiles, pair_counts = defaultdict(list), Counter()
    for row in replicate_to_tiles(
        members_df, lit(1), 15, settled=col("node") < 80
    ).collect():
        tiles[row.group, row.low_block, row.high_block].append((row.node, row.block))
    for (_, low, high), rows in tiles.items():
        pair_counts.update(
            (a, b)
            for (a, block_a), (b, block_b) in combinations(sorted(rows), 2)
            if low == high or block_a != block_b
        )
    expected = [pair for pair in combinations(range(120), 2) if pair[1] >= 80] + [
        *combinations(range(120, 123), 2)
    ]
    assert pair_counts == Counter(expected) and max(map(len, tiles.values())) < 45
