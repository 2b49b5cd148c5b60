"""Executor-side helpers that build word shingle sets as sorted 64-bit hashes and count their exact intersections."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from touchline.functions.arrays import mix_hash, row_slices, find_run_starts
from touchline.llm.ragged import split_words, text_slices


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct word shingle hashes of each non-null text, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words has one shingle containing them all. A text with no words has none.
    """
    for batch_slice in text_slices(texts):
        words = split_words(pc.ascii_lower(texts[batch_slice]))
        vocabulary = words.distinct.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.index]
        ends = np.cumsum(words.counts)
        words_left = np.repeat(ends, words.counts) - np.arange(len(hashes))
        shingles = hashes.copy()
        for step in range(1, shingle_size):
            np.copyto(
                shingles[:-step],
                mix_hash(shingles[:-step], hashes[step:]),
                where=words_left[:-step] > step,
            )
        for start, count in zip(
            (ends - words.counts).tolist(), words.counts.tolist(), strict=True
        ):
            doc_shingles = np.sort(
                shingles[start : start + max(count - shingle_size + 1, min(count, 1))]
            )
            yield doc_shingles[find_run_starts(doc_shingles)]


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets in ``left`` and the sets in ``right``.

    Computed as the product of the two incidence matrices, restricted to shingles present on both sides.
    """
    common_shingles = pc.unique(
        left.flatten().filter(pc.is_in(left.flatten(), right.flatten()))
    )
    sides = []
    for sets in (left, right):
        col_indices = (
            pc.index_in(sets.flatten(), common_shingles).fill_null(-1).to_numpy()
        )
        row_indices = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
        order = np.argsort(col_indices)
        sides.append((len(sets), row_indices[order], col_indices[order]))

    sizes = np.zeros((len(left), len(right)))
    for col_slice in row_slices(len(common_shingles), max(len(left), len(right))):
        incidences = []
        for num_rows, row_indices, col_indices in sides:
            entry_slice = slice(
                *np.searchsorted(col_indices, [col_slice.start, col_slice.stop])
            )
            incidence = np.zeros(
                (num_rows, min(col_slice.stop, len(common_shingles)) - col_slice.start),
                np.float32,
            )
            incidence[
                row_indices[entry_slice], col_indices[entry_slice] - col_slice.start
            ] = 1
            incidences.append(incidence)
        sizes += incidences[0] @ incidences[1].T
    return sizes.astype(np.int64)
