import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    physical_plan,
    read_table_rows,
)
from touchline.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from touchline.llm.tables import tokenizer_file
from touchline.llm.token_counts import TokenCounter, with_token_counts

TOKENIZER_PATH = tokenizer_file(COUNTING_TOKENIZER)
COUNTER = TokenCounter.from_file(TOKENIZER_PATH)
LIBRARY = Tokenizer.from_file(str(TOKENIZER_PATH))
TEXT_FRAGMENTS = [
    *" \n\t\xa0\x85\x1c",
    "  ",
    "a",
    "aa",
    "the",
    "'s",
    "'",
    "é",
    "1",
    "00",
    ".",
    "漢",
    "<|endoftext|>",
]


def reference_token_counts(texts):
    return [len(LIBRARY.encode(text or "", add_special_tokens=False)) for text in texts]


def actual_token_counts(texts):
    return COUNTER.count(pa.array(texts, pa.string())).tolist()


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text(max_size=30)
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        max_size=8,
    )
)
def test_counts_match_reference_tokenizer(texts):
    assert actual_token_counts(texts) == reference_token_counts(texts)


def test_character_classes_match_reference_tokenizer():
    code_points = [
        *range(0x600),
        *range(0x600, 0xD800, 37),
        *range(0xE000, 0x32000, 53),
    ]
    texts = [
        f"a{chr(code_point)}'s 1{chr(code_point)}  {chr(code_point)} b"
        for code_point in code_points
    ]
    assert actual_token_counts(texts) == reference_token_counts(texts)


def test_repeated_symbols_merge_left_to_right():
    texts = [
        symbol * count
        for symbol in ("a", "=", " ", "0", "ab", "\n")
        for count in (*range(1, 20), 1001)
    ]
    assert actual_token_counts(texts) == reference_token_counts(texts)


def test_very_long_pre_tokens_are_counted_without_splitting():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(alphabet, k=200_000))
        for alphabet in ("acgt", "abcdefghijklmnopqrstuvwxyz", "x")
    ]
    assert actual_token_counts(texts) == reference_token_counts(texts)


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.from_file(tokenizer_file(PACKING_TOKENIZER))


def test_handles_edge_cases_and_column_name_conflicts(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumn("n_tokens", lit("old"))
    rows_by_id = collect_by_key(with_token_counts(docs, TOKENIZER_PATH))
    assert [
        rows_by_id[i].n_tokens for i in range(len(EDGE_CASE_TEXTS))
    ] == reference_token_counts(EDGE_CASE_TEXTS)
    assert with_token_counts(documents(spark, []), TOKENIZER_PATH).collect() == []


def test_query_counts_tokens_for_every_document_without_shuffle(spark, small_dir):
    result_df = document_token_counts(spark, small_dir)
    rows = read_table_rows(small_dir, "documents")
    counts = reference_token_counts([row["text"] for row in rows])
    expected = [
        (row["doc_id"], len(row["text"].encode()), n, n > 512)
        for row, n in zip(rows, counts, strict=True)
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert "Exchange" not in physical_plan(result_df)
