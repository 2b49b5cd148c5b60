import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    replace_random_words,
    random_words,
    read_table_rows,
)
from touchline.llm.near_duplicates import (
    TensoredMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from touchline.llm.queries import near_duplicate_groups
from touchline.llm.shingles import intersection_sizes


def brute_force_groups(texts, shingle_size, threshold_pct):
    shingles = {}
    for key, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        )
        shingles[key] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    component_ids = reference_components(shingles, edges)
    return sorted(
        (key, len(shingles[key]), component_ids[key], component_ids[key] == key)
        for key in shingles
    )


def test_intersection_sizes_are_exact():
    rng = np.random.default_rng(1)
    sets = [
        sorted(rng.choice(40_000, size, replace=False))
        for size in (*range(1, 40), 30_000, 20_000)
    ]
    actual = intersection_sizes(pa.array(sets), pa.array(sets[30:]))
    assert actual.tolist() == [[len(set(a) & set(b)) for b in sets[30:]] for a in sets]


def test_half_key_collision_rate_follows_jaccard_similarity():
    minhash = TensoredMinHash(shingle_words=1)
    n_pairs = 400
    word_lists = [[f"{pair}-{i}" for i in range(100)] for pair in range(n_pairs)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:90], words[10:])
    ]
    (sketch,) = minhash.sketch(
        [pa.record_batch({"id": range(len(texts)), "text": texts})]
    )
    half_keys = np.array(sketch["halves"].to_pylist())
    collisions = half_keys[::2] == half_keys[1::2]
    assert abs(collisions.mean() - 0.8**3) < 0.02 and collisions.sum(axis=1).min() >= 2


def test_large_and_borderline_groups_match_brute_force(spark):
    original = random_words(1, 100)
    shared_prefix = random_words(2, 60)
    chain = random_words(3, 200)
    texts = [
        replace_random_words(original, 1 + seed % 5, seed) for seed in range(150)
    ] + [" ".join(original)] * 120
    texts += [
        " ".join(shared_prefix + random_words(f"own {seed}", 2 + seed % 30))
        for seed in range(90)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 100, 5)]
    # One pair exactly at the Jaccard threshold (17 of 20 shingles) and one just below it.
    texts += [" ".join(random_words(4, 22)[:count]) for count in (22, 19)]
    texts += [" ".join(random_words(5, 22)[:count]) for count in (22, 18)]
    texts += [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "X",
        "SAME\twords  here",
        *(replace_random_words(random_words(6, 30_000), 9, n) for n in (1, 2)),
    ]
    minhash = TensoredMinHash(
        shingle_words=3, threshold=0.85, block_shingles=2_000, block_texts=20
    )
    result_df = find_near_duplicates(documents(spark, texts, partitions=3), minhash)
    assert sorted(map(tuple, result_df.collect())) == brute_force_groups(
        dict(enumerate(texts)), 3, 85
    )


def test_keeps_one_row_per_group_with_negative_duplicate_and_null_keys(spark):
    words = random_words(1, 200)
    texts = [
        " ".join(words),
        replace_random_words(words, 1, 1),
        "twice",
        "twice",
        "no key",
        "no key",
        None,
        None,
    ]
    docs = documents(spark, texts, ids=[7, -3, 1, 1, None, None, 4, 5])
    docs = docs.withColumns({"kept": lit("old"), "count": lit(0), "row": lit(0)})
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        -3,
        1,
        4,
        5,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    assert sorted(
        map(tuple, near_duplicate_groups(spark, small_dir).collect())
    ) == brute_force_groups(texts, 3, 85)
