"""Conversions between Arrow batches and NumPy matrices, for use inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Size of the largest temporary matrix that a task builds.
_MAX_SLICE_CELLS = 2**19
_LARGE_BATCH_BYTES = 16 * 2**20
_LARGE_BATCH_ROWS = 2**18


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive batches joined up to a bounded size, for work that gains from seeing many rows at once."""
    waiting, size, rows = [], 0, 0
    for batch in batches:
        waiting.append(batch)
        size = size + batch.nbytes
        rows = rows + len(batch)
        if size >= _LARGE_BATCH_BYTES or rows >= _LARGE_BATCH_ROWS:
            joined = pa.concat_batches(waiting)
            waiting = []
            size = 0
            rows = 0
            yield joined
    if rows:
        yield pa.concat_batches(waiting)


def dense_rank_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and each value's place among them in the narrowest type that holds it."""
    coded = pa.array(values.ravel()).dictionary_encode()
    distinct, rank = np.unique(coded.dictionary.to_numpy(), return_inverse=True)
    return distinct, rank.astype(np.min_scalar_type(len(distinct))).take(
        coded.indices.to_numpy()
    ).reshape(values.shape)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Cut a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values))


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of arrays."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_byte_rows(matrix: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """A matrix of bytes as one binary value per run of rows; ``starts`` holds each run's first row."""
    offsets = (np.append(starts, len(matrix)) * matrix.shape[1]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def bounded_slices(loads: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose loads add up to at most ``limit``; a heavier item is a slice by itself."""
    totals = np.cumsum(loads, dtype=np.int64)
    start = 0
    while start < len(loads):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    totals, totals[start] - loads[start] + limit, side="right"
                )
            ),
        )
        yield slice(start, end)
        start = end


def row_slices(rows: int, width: int) -> Iterator[slice]:
    """Consecutive slices over ``rows`` rows, short enough that a matrix ``width`` wide stays small."""
    step = max(1, _MAX_SLICE_CELLS // max(width, 1))
    return (slice(start, start + step) for start in range(0, rows, step))


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances by one matrix product: fast, but exact only up to rounding."""
    squared = points @ (-2 * others.T)
    squared += (points**2).sum(axis=1)[:, None]
    squared += (others**2).sum(axis=1)
    return np.maximum(squared, 0, out=squared)


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal keys begins."""
    return np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]]))


def segmented_cumsum(amounts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Running sums along the last axis, which begin anew at each of ``starts``. The first start is 0."""
    running = amounts.cumsum(axis=-1)
    before = running[..., starts] - amounts[..., starts]
    return running - np.repeat(
        before, np.diff(starts, append=amounts.shape[-1]), axis=-1
    )


def mix_hash(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Unsigned 64-bit hashes of pairs of integers: randomness that a retried task reproduces."""
    # The increment, multipliers and shifts of the SplitMix64 generator.
    mixed = (
        np.atleast_1d(second).astype(np.uint64) + 1
    ) * 0x9E3779B97F4A7C15 + first.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)
