"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

Each document gets a small set of half keys, each built from a few minhashes, and every pair of half keys forms the
key of one hash table. The 120 tables of 6 minhashes needed for a threshold of 0.85 therefore cost 48 minhashes
instead of 720. Documents that share a key are candidates, and every match is verified on the full shingle sets.
Buckets are never exploded into pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with the most central node in its buckets. This resolves a cluster of near-duplicates with
   one comparison per member.
3. Buckets that still span multiple components are compared exhaustively, in tiles of bounded size. Comparisons
   within the largest component are skipped, and documents that share only a common passage are pruned first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    log2,
    max_by,
    min_by,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from touchline.functions.arrays import mix_hash, row_slices, to_lists, to_vectors
from touchline.llm.components import (
    connected_components,
    local_connected_components,
    with_component,
)
from touchline.llm.expressions import text_or_empty
from touchline.llm.ragged import text_slices, limit_arrow_batch_size
from touchline.llm.shingles import intersection_sizes, shingle_sets
from touchline.llm.tiles import TILE_KEYS, replicate_to_tiles
from touchline.runtime import (
    DEFAULT_SEED,
    broadcast_if_small,
    materialize,
    materialize_columns,
)

Sizes = TypeVar("Sizes")


@dataclass(frozen=True)
class TensoredMinHash:
    """Matches documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    ``miss_rate`` bounds the false negative probability for a pair exactly at the threshold; more similar pairs are
    missed far less often. Each tile block holds about ``block_shingles`` shingles, from at most about
    ``block_texts`` documents.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    half_key_hashes: int = 3
    miss_rate: float = 1e-5
    block_shingles: int = 500_000
    block_texts: int = 1_000
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.miss_rate > 0):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the miss rate above 0."
            )

    @property
    def half_keys(self) -> int:
        """The minimum number of half keys for a pair at the threshold to collide on two, within ``miss_rate``."""
        prob = self.threshold**self.half_key_hashes
        return next(
            n
            for n in count(2)
            if (1 - prob) ** n + n * prob * (1 - prob) ** (n - 1) <= self.miss_rate
        )

    def is_similar(self, overlap: Sizes, first: Sizes, second: Sizes) -> Sizes:
        """Test the Jaccard threshold on intersection and set sizes (columns or arrays), using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlap * ratio.denominator >= (first + second - overlap) * ratio.numerator
        )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the size, digest and half keys of each document's shingle set."""
        n_half_keys = self.half_keys
        multipliers = mix_hash(
            np.arange(n_half_keys * self.half_key_hashes), self.seed
        )[:, None] | np.uint64(1)
        for batch in batches:
            signatures = np.full(
                (len(batch), len(multipliers)), np.iinfo(np.uint64).max
            )
            sizes, digests = [], []
            for signature, shingles in zip(
                signatures, shingle_sets(batch["text"], self.shingle_words), strict=True
            ):
                for chunk in row_slices(len(shingles), len(multipliers)):
                    np.minimum(
                        signature,
                        (multipliers * shingles[chunk]).min(axis=1),
                        out=signature,
                    )
                sizes.append(len(shingles))
                digests.append(xxh3_128_digest(shingles.tobytes()))
            half_keys = np.arange(n_half_keys)
            for minhashes in np.hsplit(signatures, self.half_key_hashes):
                half_keys = mix_hash(minhashes, half_keys)
            columns = [
                batch["id"],
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
            ]
            yield pa.record_batch(
                [*columns, to_vectors(half_keys.view(np.int64))],
                ["id", "size", "digest", "halves"],
            )

    def full_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the full shingle set of each document."""
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                sets = list(shingle_sets(batch["text"][chunk], self.shingle_words))
                sizes = np.array([len(shingles) for shingles in sets])
                shingles = to_lists(np.concatenate(sets).view(np.int64), sizes)
                yield pa.record_batch(
                    {"node": batch["id"][chunk], "size": sizes, "shingles": shingles}
                )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return spanning edges that connect the components in a tile that contain similar documents."""
        left, right = (
            tile.filter(pc.equal(tile["block"], tile[side])) for side in TILE_KEYS[1:]
        )
        overlap = intersection_sizes(
            left["shingles"].combine_chunks(), right["shingles"].combine_chunks()
        )
        is_match = self.is_similar(
            overlap, left["size"].to_numpy()[:, None], right["size"].to_numpy()
        )
        left_components = left["component"].to_numpy()
        right_components = right["component"].to_numpy()
        rows, columns = np.nonzero(
            is_match & (left_components[:, None] != right_components)
        )
        nodes, roots = local_connected_components(
            left_components[rows], right_components[columns]
        )
        return pa.table({"node": nodes, "other": roots}).filter(nodes != roots)


def find_near_duplicates(
    docs: DataFrame,
    method: TensoredMinHash = TensoredMinHash(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning each input row's integer key, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key in the connected component, and that document is marked ``kept``. Text that
    is null or has no words never matches. Rows with the same key count as one document with all of their matches.
    Rows with a null key never match, have a null component and are kept. No other columns are read.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col(key_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    lazy_sketches = texts.mapInArrow(
        method.sketch, "id bigint, size bigint, digest binary, halves array<bigint>"
    )
    sketches = materialize_columns(lazy_sketches)
    eligible = sketches.filter(col("id").isNotNull() & (col("size") > 0))
    nodes = materialize(
        eligible.groupBy("digest", "halves").agg(
            F.min("id").alias("node"), F.count("*").alias("copies")
        )
    )
    canonical = broadcast_if_small(
        nodes.filter(col("copies") > 1).select("digest", "node")
    )
    exact_edges = eligible.join(canonical, "digest").select(
        col("id").alias("node"), col("node").alias("other")
    )

    buckets = materialize_columns(_build_candidate_buckets(nodes))
    leader_pairs = broadcast_if_small(
        buckets.groupBy("node").agg(max_by("leader", "leader_rank").alias("other"))
    )
    candidates = texts.join(
        leader_pairs.select(col("node").alias("id")), "id", "left_semi"
    )
    sets = candidates.mapInArrow(
        method.full_sets, "node bigint, size bigint, shingles array<bigint>"
    )
    sets = materialize_columns(sets.filter(col("size") > 0))

    components = broadcast_if_small(
        connected_components(_verify_candidate_pairs(leader_pairs, sets, method))
    )
    cross_edges = _link_across_components(
        with_component(buckets, components, "node", "component"), sets, method
    )
    edges = exact_edges.unionByName(
        components.withColumnRenamed("component", "other")
    ).unionByName(cross_edges)
    return with_component(
        sketches, broadcast_if_small(connected_components(edges)), "id", "component_id"
    ).select(
        col("id").alias(key_col),
        col("size").alias("n_shingles"),
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: TensoredMinHash = TensoredMinHash(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, unchanged. For duplicate keys, keep the minimum text."""
    results = find_near_duplicates(docs, method, key_col, text_col).filter(
        col(key_col).isNotNull()
    )
    key_counts = results.groupBy(key_col, "kept").count()
    flagged_keys = broadcast_if_small(
        key_counts.filter(~col("kept") | (col("count") > 1)).drop("count")
    )
    unique_docs = docs.join(flagged_keys.select(key_col), key_col, "left_anti").select(
        docs["*"]
    )
    duplicate_keys = flagged_keys.filter("kept").select(key_col)
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = docs.join(duplicate_keys, key_col, "left_semi")
    deduplicated = duplicates.groupBy(key_col).agg(
        min_by(struct(docs["*"]), text_or_empty(text_col)).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _build_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of each LSH ``bucket`` with two or more members, with the most central as ``leader``.

    A half key unique to one document cannot be part of a shared key, so only shared half keys are paired. A document
    is central if many others share its half keys, as with the original of many edited copies.
    """
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared_half_keys = broadcast_if_small(
        half_keys.groupBy("half").count().filter(col("count") > 1)
    )
    centrality = F.sum((log2("count") * 16).cast("long"))
    rank = shiftleft(centrality, 40) + shiftrightunsigned(xxhash64("node"), 24)
    candidates = materialize(
        half_keys.join(shared_half_keys, "half")
        .groupBy("node")
        .agg(sort_array(collect_list("half")).alias("halves"), rank.alias("rank"))
        .filter(size("halves") > 1)
    )
    remaining_half_keys = F.slice("halves", col("place") + 2, size("halves"))
    keys = (
        candidates.select("*", posexplode("halves").alias("place", "first"))
        .select("node", "rank", "first", explode(remaining_half_keys).alias("second"))
        .select("node", "rank", xxhash64("first", "second").alias("bucket"))
    )
    leaders = keys.groupBy("bucket").agg(
        max_by("node", "rank").alias("leader"),
        F.max("rank").alias("leader_rank"),
        F.count("*").alias("members"),
    )
    return keys.drop("rank").join(
        broadcast_if_small(leaders.filter(col("members") > 1).drop("members")), "bucket"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, method: TensoredMinHash
) -> DataFrame:
    pairs_with_sets = (
        pairs.filter(col("node") != col("other"))
        .join(sets, "node")
        .join(sets.toDF("other", "other_size", "other_shingles"), "other")
    )
    overlap = size(array_intersect("shingles", "other_shingles")).cast("long")
    return pairs_with_sets.filter(
        method.is_similar(overlap, col("size"), col("other_size"))
    )


def _link_across_components(
    buckets: DataFrame, sets: DataFrame, method: TensoredMinHash
) -> DataFrame:
    """Find edges between components that share a bucket. Buckets are grouped by their smallest component ID."""
    unresolved = (
        buckets.groupBy("bucket")
        .agg(F.min("component").alias("group"), F.max("component").alias("last"))
        .filter(col("group") != col("last"))
        .drop("last")
    )
    members = (
        buckets.join(broadcast_if_small(unresolved), "bucket")
        .select("group", "node", "component")
        .distinct()
    )
    min_load = method.block_shingles // method.block_texts
    loads = sets.groupBy("node").agg(
        greatest(F.sum("size"), lit(min_load)).alias("load")
    )
    members = materialize(members.join(broadcast_if_small(loads), "node"))
    oversized_groups = broadcast_if_small(
        members.groupBy("group", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.max(struct("load", "component"))["component"].alias("largest"),
            F.sum("load").alias("total"),
        )
        .filter(col("total") > method.block_shingles)
        .drop("total")
    )
    members = members.join(oversized_groups, "group", "left")
    if not oversized_groups.isEmpty():
        oversized = members.filter(col("largest").isNotNull()).select("group", "node")
        members = members.join(
            broadcast_if_small(_find_isolated_members(oversized, sets, method)),
            ["group", "node"],
            "left_anti",
        )
    in_largest = col("component").eqNullSafe(col("largest"))
    tiles = replicate_to_tiles(
        members, col("load"), method.block_shingles, in_largest
    ).drop("load", "largest")
    tiled_sets = sets.join(broadcast_if_small(tiles), "node")
    return tiled_sets.groupBy(*TILE_KEYS).applyInArrow(
        lambda tile: method.link_tile(tile), "node bigint, other bigint"
    )


def _find_isolated_members(
    members: DataFrame, sets: DataFrame, method: TensoredMinHash
) -> DataFrame:
    """Return members with too many unique shingles to be similar to any other document in their group."""
    shingles = sets.join(broadcast_if_small(members), "node").select(
        "group", "node", "size", explode("shingles").alias("shingle")
    )
    unique_counts = (
        shingles.groupBy("group", "shingle")
        .agg(F.count("*").alias("texts"), F.min("node").alias("node"))
        .filter(col("texts") == 1)
        .groupBy("group", "node")
        .agg(F.count("*").alias("own"))
    )
    # Skip duplicate keys: they can have multiple shingle sets, which the unique count cannot distinguish.
    sizes = (
        sets.groupBy("node")
        .agg(F.max("size").alias("size"), F.count("*").alias("sets"))
        .filter("sets = 1")
    )
    max_overlap = col("size") - col("own")
    return (
        unique_counts.join(sizes, "node")
        .filter(~method.is_similar(max_overlap, col("size"), max_overlap))
        .select("group", "node")
    )
