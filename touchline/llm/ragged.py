"""Helpers for text batches as ragged arrays (flat values plus per-text lengths), sliced to limit task memory."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from touchline.functions.arrays import bounded_slices

_SLICE_BYTES = 2 * 2**20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class Words(NamedTuple):
    """Dictionary-encoded words: the distinct values, each occurrence's index into them, and word counts per text."""

    distinct: pa.Array
    index: np.ndarray
    counts: np.ndarray


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the byte size of the Arrow batches Spark sends to Python, unless the session already sets a limit.

    Each batch is held in several off-heap buffers, which the executor retains for later stages.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _SLICE_BYTES)


def text_slices(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield size-bounded slices of whole non-null texts, so memory use is independent of Spark's batch size."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def get_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null texts, and the byte length of each text."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        segmented_sum(non_empty, word_lists.value_lengths().to_numpy()),
    )


def segmented_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the integer sums of consecutive segments with the given lengths. Segments may be empty."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(prefix_sums[np.cumsum(lengths)], prepend=0)


def segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the segments with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
