"""Connected components of a graph of any size, by repeated local contraction (Łącki et al., 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from touchline.runtime import broadcast_if_small, materialize, materialize_columns

# Once contraction leaves at most this many edges, the remaining graph is solved in a single task.
_MAX_EDGES_PER_TASK = 500_000


def local_connected_components(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node ID in each node's component."""
    nodes, index = np.unique(np.concatenate([first, second]), return_inverse=True)
    edges = index.reshape(2, len(first))
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[root]


def connected_components(
    edges: DataFrame, max_edges_per_task: int = _MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edge list to its ``component``, identified by the component's smallest node ID.

    ``edges`` must have bigint columns ``node`` and ``other``. Each round merges the nodes that select the same
    neighbour, shrinking the graph by a constant factor. Selection is a min aggregate, so high-degree nodes are
    partially aggregated before the shuffle.
    """
    return _find_components(
        materialize(edges.select("node", "other")), max_edges_per_task, depth=0
    )


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component ID of ``node_col``. An isolated node is its own component."""
    lookup = components.select(
        col("node").alias("_node"), col("component").alias("_component")
    )
    joined = df.join(lookup, col(node_col) == col("_node"), "left")
    return joined.withColumn(output_col, coalesce("_component", node_col)).drop(
        "_node", "_component"
    )


def _find_components(
    edges: DataFrame, max_edges_per_task: int, depth: int
) -> DataFrame:
    node_mapping = broadcast_if_small(_contract_edges(edges, depth))
    relabelled = with_component(
        with_component(edges, node_mapping, "node", "node"),
        node_mapping,
        "other",
        "other",
    )
    # A checkpoint would retain the size estimate, which each round's joins multiply until query planning stalls.
    remaining_edges = materialize_columns(
        relabelled.filter(col("node") != col("other"))
        .select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        .distinct()
    )
    edge_count = remaining_edges.count()
    if not edge_count:
        return node_mapping
    if edge_count <= max_edges_per_task:
        components = remaining_edges.repartition(1).mapInArrow(
            _solve_partition, "node bigint, component bigint"
        )
    else:
        components = _find_components(remaining_edges, max_edges_per_task, depth + 1)
    return with_component(
        node_mapping, broadcast_if_small(components), "component", "component"
    )


def _contract_edges(edges: DataFrame, depth: int) -> DataFrame:
    """Map each node to its representative for one round of contraction.

    The first round selects the smallest ID, which collapses stars and cliques immediately. Later rounds select by
    random priority to shorten chains.
    """
    endpoints = edges.select(
        explode(array("node", "other")).alias("end"), "node", "other"
    )
    by_node = endpoints.groupBy(col("end").alias("node"))
    if not depth:
        return by_node.agg(F.min(least("node", "other")).alias("component"))
    priorities = (
        struct(xxhash64(c, lit(depth)).alias("lot"), col(c).alias("id"))
        for c in ("node", "other")
    )
    selections = materialize(by_node.agg(F.min(least(*priorities))["id"].alias("pick")))
    representatives = selections.groupBy("pick").agg(F.min("node").alias("component"))
    return selections.join(broadcast_if_small(representatives), "pick").drop("pick")


def _solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    nodes, components = local_connected_components(
        edges["node"].to_numpy(), edges["other"].to_numpy()
    )
    yield pa.record_batch({"node": nodes, "component": components})
