import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    random_words,
    read_table_rows,
)
from touchline.llm.language import TrigramEncoder, fit_language_profiles
from touchline.llm.queries import document_languages

# Two synthetic languages with overlapping alphabets.
ALPHABETS = {"north": "aeiklmn", "south": "aeiorstñ"}


def labelled(spark, partitions=2):
    langs = [*ALPHABETS] * 10
    texts = [
        " ".join(random_words(seed, 80, ALPHABETS[lang]))
        for seed, lang in enumerate(langs)
    ]
    texts, langs = [*texts, None, "123", "unlabelled"], [*langs, "mute", "mute", None]
    return documents(spark, texts, langs=langs, partitions=partitions)


def reference_vector(encoder, text):
    normalized = "\0" + "\0".join(re.findall(r"[^\W\d_]+", text.lower())) + "\0"
    vector = np.zeros(encoder.dimensions)
    for trigram, count in Counter(
        normalized[i : i + 3] for i in range(len(normalized) - 2)
    ).items():
        first, second, third = encoder.letter_vectors(
            np.array([ord(letter) for letter in trigram])
        )
        vector += count.bit_length() * np.roll(first, 2) * np.roll(second, 1) * third
    return vector


def test_trigram_encoding_matches_reference():
    encoder = TrigramEncoder(dimensions=200)
    texts = [
        "Abc, abc  cba!",
        "",
        "a",
        "42",
        "Ñandú 漢字",
        " ".join(random_words(1, 3000)),
    ]
    expected = [reference_vector(encoder, text) for text in texts]
    assert np.array_equal(
        encoder.bundle(texts, range(len(texts)), len(texts)), expected
    )
    assert np.array_equal(encoder.bundle(texts, [1] * len(texts), 2)[1], sum(expected))


def test_prototypes_are_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        fit_language_profiles(labelled(spark, partitions)) for partitions in (1, 3)
    )
    assert single_partition.languages == multi_partition.languages == ("north", "south")
    assert np.array_equal(single_partition.prototypes, multi_partition.prototypes)


def test_handles_edge_cases_and_column_name_conflicts(spark):
    profiles = fit_language_profiles(labelled(spark))
    texts = [
        *EDGE_CASE_TEXTS,
        "7 " * 400_000 + " ".join(random_words(5, 30, ALPHABETS["south"])),
    ]
    docs = documents(spark, texts).withColumn("score", lit("old"))
    predictions = collect_by_key(profiles.identify(docs))
    for i, text in enumerate(texts):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            predictions[i].lang_pred in (ALPHABETS if has_letter else ["und"])
            and 0 <= predictions[i].score <= has_letter
        )
    assert predictions[len(EDGE_CASE_TEXTS)].lang_pred == "south"
    identified_rows = collect_by_key(profiles.keep_identified(docs))
    assert identified_rows[
        len(EDGE_CASE_TEXTS)
    ].score == "old" and not identified_rows.keys() & {0, 1, 2, 4, 5}


def test_predicts_undetermined_without_training_data(spark):
    profiles = fit_language_profiles(documents(spark, []))
    (row,) = profiles.identify(documents(spark, ["word"])).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert profiles.identify(documents(spark, [])).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    predictions = collect_by_key(document_languages(spark, medium_dir))
    docs = read_table_rows(medium_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.95
    )
