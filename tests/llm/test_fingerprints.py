import random
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, transform
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    replace_random_words,
    physical_plan,
    random_words,
)
from touchline.llm.fingerprints import OrderMinHash, signature_to_hex, with_signatures
from touchline.runtime import create_local_df


def spark_hash(*values):
    """Compute Spark's xxhash64 as a signed integer, keeping only the upper 36 bits."""
    state = 42
    for value in values:
        state = xxh64_intdigest(value, state)
    return (state - (state >> 63 << 64)) >> 28 << 28


def reference_tuples(sketch, text):
    words = text.split()
    occurrences = Counter()
    ranked_kmers = []
    for pos in range(len(words)):
        kmer = spark_hash(
            *(word.encode() for word in words[pos : pos + sketch.kmer_size])
        )
        rank = spark_hash(
            struct.pack("<q", kmer),
            struct.pack("<i", occurrences[kmer]),
            struct.pack("<i", sketch.seed),
        )
        ranked_kmers.append((pos, rank))
        occurrences[kmer] += 1
    offsets = (i * 2**64 // sketch.tuples - 2**63 for i in range(sketch.tuples))
    min_kmers = (
        sorted(ranked_kmers, key=lambda entry: (entry[1] - offset) % 2**64)[
            : sketch.tuple_size
        ]
        for offset in offsets
    )
    return [[rank for _, rank in sorted(kmers)] for kmers in min_kmers]


def likeness(spark, sketch, original, variants):
    pairs_df = create_local_df(
        spark, [(original, variant) for variant in variants], "a string, b string"
    )
    return [
        row[0]
        for row in pairs_df.select(
            sketch.likeness(sketch.signature("a"), sketch.signature("b"))
        ).collect()
    ]


@pytest.mark.parametrize(
    "sketch",
    [OrderMinHash(), OrderMinHash(kmer_size=1, tuple_size=3, tuples=10, seed=3)],
)
def test_signatures_match_reference_order_minhash(spark, sketch):
    texts = [
        "a b c",
        "la " * 70,
        " ".join(random_words(1, 500, "ab")),
        " ".join(random_words(2, 129)),
    ]
    rows = [(text, reference_tuples(sketch, text)) for text in texts]
    signatures_df = with_signatures(
        create_local_df(spark, rows, "text string, tuples array<array<bigint>>"), sketch
    )
    for actual, expected in signatures_df.select(
        "signature", transform("tuples", lambda kmers: F.hash(kmers))
    ).collect():
        assert actual == expected


def test_similarity_decreases_with_edit_distance(spark):
    words = random_words(1, 600)
    scores = likeness(
        spark,
        OrderMinHash(),
        " ".join(words),
        [replace_random_words(words, n, n) for n in (0, 10, 60, 200, 600)],
    )
    assert (
        scores == sorted(scores, reverse=True)
        and scores[0] == 1
        and scores[1] > 0.85
        and scores[-1] == 0
    )


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    words = random_words(1, 600)
    shuffled = random.Random(1).sample(words, len(words))
    sketch = OrderMinHash(kmer_size=1, tuple_size=3)
    assert (
        max(
            likeness(
                spark,
                sketch,
                " ".join(words),
                [" ".join(shuffled), " ".join(words * 3)],
            )
        )
        < 0.7
    )


def test_scripts_without_spaces_are_compared_by_character(spark):
    text = "".join(
        chr(0x4E00 + offset) for offset in random.Random(1).choices(range(2000), k=400)
    )
    assert likeness(spark, OrderMinHash(), text, [text[:200] + text[201:]])[0] > 0.9


def test_handles_edge_cases_and_column_name_conflicts(spark):
    texts = [*EDGE_CASE_TEXTS, "ha " * 100_000, "ha " * 50_000]
    signatures_df = with_signatures(
        documents(spark, texts).withColumn("signature", lit("old"))
    )
    hex_by_id = {
        key: row.hex
        for key, row in collect_by_key(
            signatures_df.select("doc_id", signature_to_hex("signature").alias("hex"))
        ).items()
    }
    assert hex_by_id[0] == hex_by_id[1] == hex_by_id[2] and hex_by_id[6] == hex_by_id[7]
    assert len(set(hex_by_id.values())) == len(texts) - 3 and {
        len(value) for value in hex_by_id.values()
    } == {512}
    assert with_signatures(documents(spark, [])).collect() == []


def test_signature_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = physical_plan(
        with_signatures(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
