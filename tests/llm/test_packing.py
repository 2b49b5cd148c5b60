import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words, read_table_rows
from touchline.llm.packing import assemble_sequences, pack_documents, place_pieces
from touchline.llm.packing_plan import (
    exact_fit_combinations,
    plan_layouts,
    assign_slots,
    solve_repeats,
)
from touchline.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, packed_pieces
from touchline.llm.tables import tokenizer_file
from touchline.llm.token_ids import TokenEncoder, TokenizerSpec

TOKENIZER_PATH = tokenizer_file(PACKING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
TEXT_FRAGMENTS = [
    *" \n\t\xa0\x1caΣİ1.'漢",
    "\N{COMBINING ACUTE ACCENT}",
    "'s",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def ids_of(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def sequence_lengths(pieces, window):
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert (
        sorted(end_offsets) == [*range(len(end_offsets))]
        and max(end_offsets.values()) <= window
    )
    return list(end_offsets.values())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = tokenizer_file(name).read_text()
    encoder = TokenEncoder(TokenizerSpec.parse(tokenizer_json))
    reference = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=150, deadline=None)
    @given(
        st.lists(
            st.text(max_size=20)
            | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected

    assert_token_ids_match()


def test_latin_character_encoding_matches_reference_tokenizer():
    texts = [
        f"{char} A{char}b {char}'S 1{char}{char}." for char in map(chr, range(0x250))
    ]
    ids, counts = TokenEncoder(TokenizerSpec.parse(TOKENIZER_PATH.read_text())).encode(
        pa.array(texts)
    )
    assert [[*part, 1] for part in np.split(ids, np.cumsum(counts)[:-1])] == [
        *map(ids_of, texts)
    ]


def test_solve_repeats_satisfies_kkt_conditions():
    n_classes = 48
    combinations = exact_fit_combinations(n_classes)
    demand = np.append(0, np.random.default_rng(1).integers(0, 1000, n_classes))
    piece_counts = np.array(
        [np.bincount(row, minlength=n_classes + 1) for row in combinations]
    )
    repeats = solve_repeats(combinations, demand)
    gradient = piece_counts @ (
        np.arange(n_classes + 1) * (demand - repeats @ piece_counts)
    )
    assert (
        repeats.min() >= 0
        and gradient.max() < 1e-3
        and np.abs(gradient[repeats > 0]).max() < 1e-3
    )


def test_least_squares_finds_perfect_packing_missed_by_best_fit():
    assert {
        (layout.room, layout.repeats) for layout in plan_layouts({4: 100, 3: 200}, 10)
    } == {(0, 100)}


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**12)))
def test_planned_piece_counts_match_histogram(histogram):
    planned_counts = Counter()
    for layout in plan_layouts(histogram, 30):
        assert (
            0
            <= layout.room
            == 30 - sum(length * count for length, count in layout.runs)
        )
        for length, count in layout.runs:
            planned_counts[length] += count * layout.repeats
    assert planned_counts == histogram


def test_plan_for_trillions_of_tokens_has_few_layouts_and_low_padding():
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 1.1, 200_000).astype(int) % 2048 + 1
    )
    layouts = plan_layouts(
        {length: count * 10**5 for length, count in Counter(lengths.tolist()).items()},
        2048,
    )
    padding_ratio = sum(layout.room * layout.repeats for layout in layouts) / (
        lengths.sum() * 10**5
    )
    assert len(layouts) < 10_000 and padding_ratio < 0.01


@settings(max_examples=100, deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 40), min_size=1),
    st.sampled_from([0, 0.01, 0.2]),
)
def test_slots_are_disjoint_and_respect_padding_limit(histogram, max_padding):
    assigned_positions = [
        slot.first_position
        + rank // slot.per_repeat * slot.stride
        + rank % slot.per_repeat * slot.slot_length
        + i
        for slot in assign_slots(plan_layouts(histogram, 30), 30, max_padding)
        for rank in range(slot.end_rank - slot.first_rank)
        for i in range(slot.slot_length)
    ]
    positions = set(assigned_positions)
    n_tokens = sum(length * count for length, count in histogram.items())
    assert len(assigned_positions) == len(positions) == n_tokens
    assert all(
        position % 30 == 0 or position - 1 in positions for position in positions
    )
    assert (max(positions) // 30 + 1) * 30 - n_tokens < max_padding * n_tokens + 30


def test_texts_just_over_half_window_are_split_unless_padding_is_allowed(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    docs = documents(spark, [text] * 100)
    ids = ids_of(text)
    pieces = pack_documents(docs, TOKENIZER_PATH, end_id=1, window=24).collect()
    assert len(sequence_lengths(pieces, 24)) == -(-100 * len(ids) // 24)
    reassembled_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(reassembled_ids[piece.doc_id])
            and len(piece.ids) == 4 * piece.length
        )
        reassembled_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert reassembled_ids == dict.fromkeys(range(100), ids)

    unsplit_pieces = pack_documents(
        docs, TOKENIZER_PATH, end_id=1, window=24, max_padding=24
    ).collect()
    assert sequence_lengths(unsplit_pieces, 24) == [len(ids)] * 100


def test_edge_case_rows_round_trip_through_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 47,
        "a " * 48,
        " ".join(random_words(1, 5_000)),
        *["one hot length"] * 200,
    ]
    docs = documents(spark, texts, ids=[None, *range(1, 12), *[99] * 200]).withColumn(
        "offset", lit("old")
    )
    packed_df = pack_documents(docs, TOKENIZER_PATH, end_id=1, window=48)
    pieces = packed_df.collect()
    sequence_lengths(pieces, 48)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7, window=48).collect()
    }
    actual = Counter()
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        actual.update(
            (piece.doc_id, piece.doc_tokens, piece.start + i, token_id)
            for i, token_id in enumerate(ids)
        )
    rows = [(row.doc_id, ids_of(row.text)) for row in docs.collect()]
    assert actual == Counter(
        (doc_id, len(ids), i, token_id)
        for doc_id, ids in rows
        for i, token_id in enumerate(ids)
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    docs = documents(spark, ["a " * 7, "a " * 8])
    sequences = assemble_sequences(
        pack_documents(docs, TOKENIZER_PATH, end_id=1, window=12), pad_id=7, window=12
    ).collect()
    padding = {
        row.n_tokens: np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        for row in sequences
    }
    assert padding == {8: [], 9: [7] * 3}


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_documents(documents(spark, []), TOKENIZER_PATH, end_id=1).collect() == []
    )
    with pytest.raises(ValueError, match="length"):
        place_pieces(spark.range(9, 10).toDF("length"), window=8)


def test_query_packs_every_token_once_with_low_padding(spark, small_dir):
    pieces = packed_pieces(spark, small_dir).collect()
    ids_by_doc = {
        doc["doc_id"]: ids_of(doc["text"])
        for doc in read_table_rows(small_dir, "documents")
    }
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = ids_by_doc[piece.doc_id]
        checksum = zlib.crc32(
            np.array(ids[piece.start : piece.start + piece.length], "<u4").tobytes()
        )
        assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (
            packed_counts[piece.doc_id],
            len(ids),
            checksum,
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert np.mean(sequence_lengths(pieces, 2048)) > 0.97 * 2048
