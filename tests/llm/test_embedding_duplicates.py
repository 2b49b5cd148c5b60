import math
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql.functions import lit

from tests.llm.support import reference_components, read_table_rows
from touchline.llm.embedding_duplicates import StableHashing, find_duplicate_embeddings
from touchline.llm.queries import embedding_groups
from touchline.runtime import create_local_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_groups(rows):
    normalized = {
        key: (np.array(vector) / math.hypot(*vector), (label, len(vector)))
        for key, vector, label in rows
        if label is not None
        and vector
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    }
    candidate_pairs = (
        (a, b)
        for a, b in combinations(normalized, 2)
        if normalized[a][1] == normalized[b][1]
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if normalized[a][0] @ normalized[b][0] >= 0.93
    ]
    degree = Counter(key for edge in edges for key in edge)
    component_ids = reference_components([row[0] for row in rows], edges)
    return sorted(
        (key, degree[key], component_id, key == component_id)
        for key, component_id in component_ids.items()
    )


def test_lsh_collision_rate_is_high_at_threshold_and_low_for_orthogonal_vectors():
    lsh = StableHashing.tuned(0.93, vectors=10_000, miss_rate=0.01)
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(1).normal(size=(2000, 64, 2))
    )[0].transpose(2, 0, 1)
    similar = 0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal
    base_keys, similar_keys, orthogonal_keys = (
        lsh.keys(vectors, lsh.directions(64)) for vectors in (base, similar, orthogonal)
    )
    assert (base_keys == similar_keys).any(axis=1).mean() > 0.98 and (
        base_keys == orthogonal_keys
    ).any(axis=1).mean() < 0.005


def test_clustered_borderline_and_invalid_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(3, 16))
    vectors = (
        [centres[0] + rng.normal(size=16) * 0.01 for _ in range(120)]
        + [centres[0]] * 50
        + [centres[0] * 1e200]
    )
    vectors += [centres[1 + i % 2] + rng.normal(size=16) * 0.3 for i in range(120)] + [
        *rng.normal(size=(80, 16))
    ]
    rows = [(vector.tolist(), 0 if i % 7 else 1) for i, vector in enumerate(vectors)]
    rows += [
        (invalid, 0)
        for invalid in (
            None,
            [],
            [0.0, -0.0],
            [1.0, None],
            [1.0, math.nan],
            [1.0, math.inf],
        )
    ] * 2
    rows += [
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
        ([1.0, 2.0], 0),
        ([2.0, 4.1], 0),
        ([1.0, 2.0, 0.0], 0),
    ]
    rows = [
        (int(key), *row)
        for key, row in zip(rng.permutation(len(rows)) - 50, rows, strict=True)
    ]
    df = create_local_df(spark, rows, EMBEDDINGS_SCHEMA).withColumns(
        {"n_links": lit("old"), "node": lit(0)}
    )
    result_df = find_duplicate_embeddings(
        df, within="label", miss_rate=1e-7, block_vectors=40
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_groups(rows)


def test_links_rows_with_duplicate_keys_but_not_null_keys(spark):
    df = create_local_df(
        spark, [(1, [1.0], 0), (1, [1.0], 1), (None, [1.0], 0)], EMBEDDINGS_SCHEMA
    )
    row_counts = Counter(map(tuple, find_duplicate_embeddings(df).collect()))
    assert row_counts == {(1, 1, 1, True): 2, (None, 0, None, True): 1}


def test_empty_input_returns_no_rows(spark):
    assert (
        find_duplicate_embeddings(
            create_local_df(spark, [], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_table_rows(small_dir, "embeddings")
    ]
    assert sorted(
        map(tuple, embedding_groups(spark, small_dir).collect())
    ) == brute_force_groups(rows)
