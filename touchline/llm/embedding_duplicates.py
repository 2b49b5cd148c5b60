"""Near-duplicate embedding detection with Euclidean p-stable LSH (Datar et al., 2004) and exact cosine verification.

For unit vectors, a cosine threshold is equivalent to a Euclidean distance threshold. Each hash table quantises
several Gaussian projections of a vector, and vectors that match on all of them share a bucket. Identical vectors are
first deduplicated into one weighted node. Buckets with the same leader (smallest node ID) form a candidate group, so
near-duplicates are shuffled a few times rather than once per table. Groups are compared in tiles of bounded size,
which return link counts and a spanning forest instead of pairs. A pair is counted only for the first table in which
it collides.

Vectors within half the threshold angle of a large group's leader are all linked to each other. These dense cores are
counted without pairwise comparison, so the cost of a large cluster of near-duplicates is linear in its size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    forall,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from touchline.functions.arrays import mix_hash, row_slices, to_matrix, to_vectors
from touchline.llm.components import (
    connected_components,
    local_connected_components,
    with_component,
)
from touchline.llm.tiles import TILE_KEYS, replicate_to_tiles
from touchline.runtime import (
    DEFAULT_SEED,
    broadcast_if_small,
    repartition_and_group,
    materialize,
)

# Width of a quantisation step, as a multiple of the maximum distance between linked vectors.
_QUANTISATION_WIDTH = 4.0
# Key length is tuned so that a vector collides with about this many unrelated vectors per table.
_TARGET_RANDOM_COLLISIONS = 0.1
# Rounding to this grid makes projections exact in double precision, so hash keys are deterministic across tasks.
_GRID_SCALE = 2.0**18
_WINDOW_ROWS = 128
_BLOCK_VECTORS, _BUNDLE_ROWS = 500, 1_000


def _collision_probability(width: float, distance: float) -> float:
    """Return the probability that two points ``distance`` apart collide on one quantised projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(
        2 / math.pi
    ) / ratio * -math.expm1(-(ratio**2) / 2)


def _l2_normalise(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class StableHashing:
    """P-stable LSH for a cosine ``threshold``, with ``tables`` keys of ``projections`` quantised projections each."""

    threshold: float
    width: float
    projections: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls, threshold: float, vectors: int, miss_rate: float, seed: int = DEFAULT_SEED
    ) -> "StableHashing":
        """Choose the key length from the number of ``vectors``, then enough tables to meet ``miss_rate``."""
        if not (0 < threshold < 1 and 0 < miss_rate < 1):
            raise ValueError(
                "The threshold and the miss rate must lie between 0 and 1."
            )
        radius = math.sqrt(2 - 2 * threshold)
        width = _QUANTISATION_WIDTH * radius
        random_collision_prob = _collision_probability(width, math.sqrt(2))
        projections = math.ceil(
            math.log(_TARGET_RANDOM_COLLISIONS / max(vectors, 1), random_collision_prob)
        )
        tables = math.ceil(
            math.log(miss_rate)
            / math.log1p(-(_collision_probability(width, radius) ** projections))
        )
        return cls(threshold, width, projections, tables, seed)

    def directions(self, dimensions: int) -> np.ndarray:
        """Return the Gaussian projection matrix for all tables, with one direction per column."""
        samples = np.random.default_rng(self.seed).standard_normal(
            (dimensions, self.tables * self.projections)
        )
        return np.rint(samples * _GRID_SCALE)

    def keys(self, vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
        """Return the hash key of each vector in each table. ``vectors`` must be L2-normalised."""
        salts = mix_hash(np.arange(directions.shape[1]), self.seed)
        keys = np.empty((len(vectors), self.tables), np.int64)
        for chunk in row_slices(len(vectors), len(salts)):
            bins = (
                np.rint(vectors[chunk] * _GRID_SCALE)
                @ directions
                / (_GRID_SCALE**2 * self.width)
                + salts / 2.0**64
            )
            hashed = np.floor(bins).astype(np.int64) * mix_hash(salts, 0).view(np.int64)
            keys[chunk] = hashed.reshape(-1, self.tables, self.projections).sum(axis=2)
        return keys

    def key_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of nodes with the ``vector`` column replaced by its LSH ``keys``."""
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for dimensions in np.unique(lengths):
                sub_batch = batch.filter(lengths == dimensions)
                directions = self.directions(dimensions)
                for chunk in row_slices(len(sub_batch), dimensions):
                    keys = self.keys(
                        _l2_normalise(sub_batch["vector"][chunk]), directions
                    )
                    yield sub_batch[chunk].select(["node", "scope"]).append_column(
                        "keys", to_vectors(keys)
                    )

    def compare_tiles(self, rows: pa.Table) -> pa.Table:
        """Return each linked node with its link count and local component ID. ``rows`` must hold complete tiles."""
        rows = rows.sort_by([(name, "ascending") for name in TILE_KEYS])
        vectors = _l2_normalise(rows["vector"])
        node_ids = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        tables = rows["tables"].combine_chunks()
        in_group = np.zeros((len(rows), self.tables), bool)
        in_group[
            np.repeat(np.arange(len(rows)), tables.value_lengths().to_numpy()),
            tables.flatten().to_numpy(),
        ] = True

        directions = self.directions(vectors.shape[1])
        keys = np.zeros(in_group.shape, np.int64)
        has_keys = np.zeros(len(rows), bool)
        counts = np.zeros(len(rows), np.int64)
        forests = [np.zeros((2, 0), np.int64)]
        for left, right in self._close_pairs(rows, vectors):
            unhashed = np.union1d(left[~has_keys[left]], right[~has_keys[right]])
            keys[unhashed], has_keys[unhashed] = (
                self.keys(vectors[unhashed], directions),
                True,
            )
            collides = keys[left] == keys[right]
            owns_pair = collides.any(axis=1) & in_group[left, collides.argmax(axis=1)]
            left, right = left[owns_pair], right[owns_pair]
            np.add.at(counts, left, copies[right])
            np.add.at(counts, right, copies[left])
            forests.append(
                np.stack(local_connected_components(node_ids[left], node_ids[right]))
            )

        nodes, roots = local_connected_components(*np.hstack(forests))
        linked = node_ids[counts > 0]
        return pa.table(
            {
                "node": linked,
                "links": counts[counts > 0],
                "other": roots[np.searchsorted(nodes, linked)],
            }
        )

    def _close_pairs(
        self, rows: pa.Table, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of each tile's candidate pairs that meet the threshold, in bounded chunks."""
        group, low, high, block, core = (
            rows[name].fill_null(0).to_numpy() for name in (*TILE_KEYS, "block", "core")
        )
        in_core = rows["core"].is_valid().to_numpy()
        tile = np.cumsum(
            np.concatenate(
                [
                    [0],
                    (group[1:] != group[:-1])
                    | (np.diff(low) != 0)
                    | (np.diff(high) != 0),
                ]
            )
        )
        for start in range(0, len(rows), _WINDOW_ROWS):
            window = slice(start, start + _WINDOW_ROWS)
            end = np.searchsorted(tile, tile[window][-1], side="right")
            left, right = (
                np.argwhere(
                    unit_vectors[window] @ unit_vectors[start:end].T >= self.threshold
                ).T
                + start
            )
            valid_blocks = (block[left] != block[right]) | (low[left] == high[left])
            same_core = in_core[left] & in_core[right] & (core[left] == core[right])
            mask = (
                (left < right) & (tile[left] == tile[right]) & valid_blocks & ~same_core
            )
            left, right = left[mask], right[mask]
            for chunk in row_slices(len(left), self.tables):
                yield left[chunk], right[chunk]


def find_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
    miss_rate: float = 1e-4,
    block_vectors: int = _BLOCK_VECTORS,
) -> DataFrame:
    """Cluster near-duplicates and return each input row's integer ID, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their cosine similarity is at least ``threshold``; a pair exactly at the threshold is missed
    with probability at most ``miss_rate``. If ``within`` is set, they must also share a non-null value in that column.
    ``n_links`` counts the other directly linked rows, including exact duplicates. ``component_id`` is the smallest ID
    in the connected component, and ``kept`` is true for that row. Vectors of different dimensions are never linked.
    Rows with a null ID, or whose vector is null, empty, all zeros or has a null or non-finite element, have no links
    and are kept. Other columns are not read.
    """
    scope = col(within) if within else lit(0)
    is_finite = forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        col(id_col).isNotNull()
        & scope.isNotNull()
        & is_finite
        & exists(vector_col, lambda x: x != 0)
    )
    digest = concat_ws(
        ":", *(xxhash64(lit(salt), scope, vector_col) for salt in range(2))
    )
    rows = embeddings.select(
        col(id_col).cast("long").alias("id"),
        when(is_valid, digest).alias("digest"),
        xxhash64(scope, size(vector_col)).alias("scope"),
        col(vector_col).alias("vector"),
    )
    nodes = materialize(
        rows.filter(col("digest").isNotNull())
        .groupBy("digest", "scope", "vector")
        .agg(F.min("id").alias("node"), count("*").alias("copies"))
    )
    max_scope_size = nodes.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    lsh = StableHashing.tuned(threshold, max_scope_size, miss_rate)

    edges = materialize(_compare_candidates(nodes, lsh, block_vectors))
    link_counts = broadcast_if_small(
        edges.groupBy("node").agg(F.sum("links").alias("links"))
    )
    node_stats = nodes.select("digest", "node", "copies").join(
        link_counts, "node", "left"
    )
    node_stats = with_component(
        node_stats, broadcast_if_small(connected_components(edges)), "node", "component"
    )
    component = coalesce("component", "id")
    return rows.join(
        broadcast_if_small(node_stats.filter("copies > 1 OR links > 0")),
        "digest",
        "left",
    ).select(
        col("id").alias(id_col),
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
        component.alias("component_id"),
        col("id").eqNullSafe(component).alias("kept"),
    )


def _build_candidate_groups(nodes: DataFrame, lsh: StableHashing) -> DataFrame:
    """Return each (``group``, ``node``) membership with the ``tables`` where the node shares the leader's bucket."""
    keys = (
        nodes.select("node", "scope", "vector")
        .mapInArrow(lsh.key_batches, "node bigint, scope bigint, keys array<bigint>")
        .select("node", "scope", posexplode("keys").alias("table", "key"))
        .select("node", "table", xxhash64("scope", "table", "key").alias("bucket"))
    )
    buckets = keys.groupBy("bucket").agg(
        F.min("node").alias("group"), count("*").alias("members")
    )
    leaders = broadcast_if_small(buckets.filter(col("members") > 1).drop("members"))
    return (
        keys.join(leaders, "bucket")
        .groupBy("group", "node")
        .agg(collect_list("table").alias("tables"))
    )


def _find_dense_cores(
    members: DataFrame, nodes: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Return the nodes within half the threshold angle of the leader (``core``) of their largest oversized group."""

    def dot(left_col: str, right_col: str) -> Column:
        products = zip_with(left_col, right_col, lambda a, b: a.cast("double") * b)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    large_groups = broadcast_if_small(
        members.groupBy("group").count().filter(col("count") > block_vectors)
    )
    largest_group = F.max(struct("count", "group"))["group"].alias("core")
    assignments = broadcast_if_small(
        members.join(large_groups, "group").groupBy("node").agg(largest_group)
    )
    leaders = (
        nodes.join(large_groups, col("node") == col("group"))
        .select("node", "vector")
        .toDF("core", "hub")
    )
    node_sq = dot("vector", "vector")
    leader_sq = dot("hub", "hub")
    # Vectors whose squared norms overflow or underflow fail this check and fall back to tile comparison.
    cosine = when(
        least(node_sq, leader_sq) > 1e-200,
        dot("vector", "hub") / sqrt(node_sq) / sqrt(leader_sq),
    )
    in_core = cosine.between(math.sqrt((1 + threshold) / 2) + 1e-9, 1 + 1e-9)
    core_members = (
        nodes.join(assignments, "node")
        .join(broadcast_if_small(leaders), "core")
        .filter(in_core)
    )
    return core_members.groupBy("node", "core").agg(F.sum("copies").alias("copies"))


def _compare_candidates(
    nodes: DataFrame, lsh: StableHashing, block_vectors: int
) -> DataFrame:
    """Return rows of ``node``, a partial count of its ``links``, and an ``other`` node in the same component."""
    members = materialize(_build_candidate_groups(nodes, lsh))
    cores = broadcast_if_small(
        _find_dense_cores(members, nodes, lsh.threshold, block_vectors)
    )
    core_sizes = broadcast_if_small(
        cores.groupBy("core").agg(F.sum("copies").alias("size"))
    )
    core_edges = cores.join(core_sizes, "core").select(
        "node", col("size") - col("copies"), "core"
    )

    members = members.join(cores.drop("copies"), "node", "left")
    core_counts = (
        members.filter(col("core").isNotNull()).groupBy("group", "core").count()
    )
    main_cores = core_counts.groupBy("group").agg(
        F.max(struct("count", "core"))["core"].alias("main")
    )
    in_main_core = coalesce(col("core") == col("main"), lit(False))
    members = members.join(broadcast_if_small(main_cores), "group", "left")
    tiles = broadcast_if_small(
        replicate_to_tiles(members, lit(1), block_vectors, in_main_core).drop("main")
    )

    # Most tiles hold only two or three vectors, so batch many tiles into each UDF call.
    n_bundles = tiles.count() // _BUNDLE_ROWS + 1
    tiled = nodes.select("node", "copies", "vector").join(tiles, "node")
    tiled = tiled.withColumns(
        {"bundle": pmod(xxhash64(*TILE_KEYS), lit(n_bundles)), "length": size("vector")}
    )
    tile_edges = repartition_and_group(tiled, "bundle", "length").applyInArrow(
        lambda rows: lsh.compare_tiles(rows), "node bigint, links bigint, other bigint"
    )
    return tile_edges.union(core_edges)
