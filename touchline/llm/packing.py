"""Pack documents into fixed-length training sequences with little padding.

``split_into_pieces`` tokenizes each document and splits it only if it exceeds the context window. ``place_pieces``
assigns each piece a sequence and offset using a plan built from the length histogram, and splits pieces again only if
keeping them whole would leave too much padding. ``assemble_sequences`` concatenates and pads the pieces.
Token IDs are stored as binary values of little-endian uint32, the format that trainers memory-map.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    when,
)

from touchline.functions.arrays import to_byte_rows
from touchline.llm.expressions import text_or_empty
from touchline.llm.packing_plan import Slot, plan_layouts, assign_slots
from touchline.llm.ragged import segment_indices, text_slices, limit_arrow_batch_size
from touchline.llm.token_ids import TokenEncoder, TokenizerSpec
from touchline.operators.ordering import row_index_in_partition
from touchline.runtime import (
    broadcast_if_small,
    collect_bounded,
    create_local_df,
    materialize_columns,
)

WINDOW = 2048
MAX_PADDING = 0.002
_TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    window: int = WINDOW,
    key_col: str = "doc_id",
    text_col: str = "text",
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its ``ids``, ``sequence_id`` and ``offset``."""
    return place_pieces(
        split_into_pieces(docs, tokenizer_path, end_id, window, key_col, text_col),
        window,
        max_padding,
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    window: int = WINDOW,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``window`` tokens.

    Returns one row per piece: the key, ``start`` within the document, ``length``, ``doc_tokens`` and ``ids``.
    ``end_id`` is appended to every document, so a null or empty text yields one piece containing only that ID. Each
    input row is a separate document, even if its key is null or duplicated. Only the key and text columns are read.
    """
    spec = TokenizerSpec.parse(Path(tokenizer_path).read_text(encoding="utf-8"))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(spec)
        for batch in batches:
            for batch_slice in text_slices(batch["text"]):
                ids, token_counts = encoder.encode(batch["text"][batch_slice])
                ids = np.insert(ids, np.cumsum(token_counts), end_id).astype(
                    _TOKEN_ID_DTYPE, copy=False
                )
                token_counts = token_counts + 1
                piece_counts = -(-token_counts // window)
                doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
                starts = (
                    segment_indices(np.zeros_like(piece_counts), piece_counts) * window
                )
                lengths = np.minimum(token_counts[doc_indices] - starts, window)
                id_bytes = to_byte_rows(
                    ids.view(np.uint8).reshape(-1, _TOKEN_ID_DTYPE.itemsize),
                    np.cumsum(lengths) - lengths,
                )
                columns = [
                    batch["key"][batch_slice].take(doc_indices),
                    starts,
                    lengths,
                    token_counts[doc_indices],
                    id_bytes,
                ]
                yield pa.record_batch(
                    columns, ["key", "start", "length", "doc_tokens", "ids"]
                )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col(key_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    schema = f"key {texts.dtypes[0][1]}, start bigint, length bigint, doc_tokens bigint, ids binary"
    return texts.mapInArrow(tokenize_and_split, schema).withColumnRenamed(
        "key", key_col
    )


def place_pieces(
    pieces: DataFrame, window: int = WINDOW, max_padding: float = MAX_PADDING
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on rows with ``start``, ``ids`` and a ``length`` up to ``window``.

    For any length distribution, total padding is less than ``max_padding`` times the token count, plus one window.
    To meet this bound, pieces in the least-filled sequences may be split in two. Setting ``max_padding`` to the
    window size disables splitting.

    Sequence IDs are consecutive from 0. Pieces of equal length are interchangeable and are assigned to slots in
    partition order. Ranks are computed from per-partition counts, so a very frequent length does not cause skew.
    """
    # Sort longest first: Parquet estimates page sizes from earlier rows, so growing rows would produce huge pages.
    indexed_pieces = materialize_columns(
        pieces.select("length", struct("*").alias("piece"))
        .sortWithinPartitions(desc("length"))
        .withColumns({"part": spark_partition_id(), "row": row_index_in_partition()})
    )
    runs = indexed_pieces.groupBy("length", "part").agg(
        count("*").alias("pieces"), F.min("row").alias("first_row")
    )
    preceding_count = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("pieces")
    runs = broadcast_if_small(
        runs.select(
            "length",
            "part",
            "pieces",
            (preceding_count - col("first_row")).alias("shift"),
        )
    )

    histogram = dict(
        collect_bounded(
            runs.groupBy("length").sum("pieces"), window, "different lengths"
        )
    )
    if not all(length and 1 <= length <= window for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {window}.")
    schema = ", ".join(f"{name} bigint" for name in Slot._fields)
    slots = create_local_df(
        pieces.sparkSession,
        assign_slots(plan_layouts(histogram, window), window, max_padding),
        schema,
    )

    rank = col("row") + col("shift")
    in_slot = (
        (col("length") == col("slot_length"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    placed_pieces = (
        indexed_pieces.join(runs, ["length", "part"])
        .join(broadcast(slots), in_slot)
        .withColumn("place", rank - col("first_rank"))
    )
    position = expr(
        "first_position + place div per_repeat * stride + place % per_repeat * length"
    )
    return _split_at_window_boundaries(
        placed_pieces.select("piece", position.alias("position")), window
    )


def _split_at_window_boundaries(placed_pieces: DataFrame, window: int) -> DataFrame:
    """Split each ``piece`` into one row per sequence it overlaps (one or two), based on its global ``position``."""
    sequence_ids = expr(
        f"sequence(position div {window}, (position + piece.length - 1) div {window})"
    )
    piece = col("piece")
    position = col("position")
    sequence = col("sequence")
    start = greatest(position, sequence * window)
    piece_offset = start - position
    length = least(position + piece["length"], (sequence + 1) * window) - start
    fragment = (
        piece.withField("start", piece["start"] + piece_offset)
        .withField("length", length)
        .withField(
            "ids",
            substr(
                piece["ids"],
                piece_offset * _TOKEN_ID_DTYPE.itemsize + 1,
                length * _TOKEN_ID_DTYPE.itemsize,
            ),
        )
        .withField("sequence_id", sequence)
        .withField("offset", start % window)
    )
    return (
        placed_pieces.withColumn("sequence", explode(sequence_ids))
        .select(fragment.alias("part"))
        .select("part.*")
    )


def assemble_sequences(
    placed_pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, the piece ``offsets`` and the concatenated ``ids``.

    IDs are padded to ``window`` unless the token count is a power of two, as those sequences can be batched as is.
    """
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        ids,
        window * _TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )
