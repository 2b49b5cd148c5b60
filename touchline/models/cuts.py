"""Exact search for a node's best split by iterative histogram refinement.

Each pass aggregates rows into bins, each a narrow range of one feature's values in one node. This gives the exact Gini
decrease of every split between bins. The decrease is convex in the two class weights, so sending each class of a bin
to opposite sides gives an upper bound for all splits inside it. A bin that may contain a better split becomes a span,
which the next pass subdivides into bins, until no spans remain. Rows are never sorted or shuffled, and the result is
independent of partitioning.

Statistics arrays (``stats``, ``amounts``) hold along their first axis: the class 1 weight, the total weight, any extra
sums the caller needs for the left side of a split, and the row count. The last axis of every array indexes the items.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple, TypeVar

import numpy as np

from touchline.functions.arrays import find_run_starts, segmented_cumsum
from touchline.functions.impurity import GINI_TOLERANCE, gini_decrease

POSITIVE, WEIGHT, COUNT = 0, 1, -1
NO_SPLIT = -1.0
# Number of leading value bits used to bin a span. Spans with few rows can afford one bin per value.
_OPEN_BITS = 20
_CROWDED_BITS = 11
_SPARSE_BITS = 36
# Features with at most this many distinct values also get the finest bins, regardless of span size.
_SMALL_INPUT_THRESHOLD = 2**16
_CELLS_PER_PASS = 2**20

Columns = TypeVar("Columns", bound=tuple)


class HistogramBins(NamedTuple):
    """Per-bin statistics and min/max values, sorted by key. The upper bits of the key hold the span index."""

    key: np.ndarray
    amounts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Spans(NamedTuple):
    """Value ranges of a ``candidate`` feature in the node at ``slot``, with Gini decrease upper bound ``promise``.

    ``whole`` holds the node's statistics, and ``before`` those of its rows below the range. ``variety`` is the
    feature's approximate cardinality, or infinity if unknown; it affects the passes but never the resulting splits.
    """

    slot: np.ndarray
    candidate: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    whole: np.ndarray
    before: np.ndarray
    promise: np.ndarray
    variety: np.ndarray


class Splits(NamedTuple):
    """Node splits, with statistics for the ``whole`` node and its ``left`` child."""

    slot: np.ndarray
    candidate: np.ndarray
    threshold: np.ndarray
    whole: np.ndarray
    left: np.ndarray
    decrease: np.ndarray


def select(table: Columns, indexer: np.ndarray | slice) -> Columns:
    """Select a subset of bins, spans or splits."""
    return type(table)(*(column[..., indexer] for column in table))


def joined(tables: Sequence[Columns]) -> Columns:
    """Concatenate tables of the same type."""
    return type(tables[0])(
        *(np.concatenate(columns, axis=-1) for columns in zip(*tables, strict=True))
    )


def merge_histograms(*histograms: HistogramBins) -> HistogramBins:
    """Merge histograms by aggregating bins with the same key."""
    bins = joined(histograms)
    order = bins.key.argsort()
    bins = HistogramBins(*(column.take(order, axis=-1) for column in bins))
    starts = find_run_starts(bins.key)
    min_max = np.minimum.reduceat(bins.low, starts), np.maximum.reduceat(
        bins.high, starts
    )
    return HistogramBins(
        bins.key[starts], np.add.reduceat(bins.amounts, starts, axis=-1), *min_max
    )


def make_bin_keys(span_idx: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Pack each span index and the bin index within that span (``part``) into a bin key."""
    return span_idx.astype(np.int64) << _SPARSE_BITS | part.astype(np.int64)


def get_span_indices(bins: HistogramBins) -> np.ndarray:
    """Return the span index of each bin."""
    return bins.key >> _SPARSE_BITS


def build_initial_histogram(
    span_idx: np.ndarray, values: np.ndarray, stats: np.ndarray
) -> HistogramBins:
    """Build the histogram for spans that are still unbounded, using 256 bins per power of two."""
    return merge_histograms(
        HistogramBins(
            make_bin_keys(
                span_idx, _to_sortable_uint(values) >> np.uint64(64 - _OPEN_BITS)
            ),
            stats,
            values,
            values,
        )
    )


def build_span_histogram(
    spans: Spans,
    slot: np.ndarray,
    candidate: np.ndarray,
    values: np.ndarray,
    stats: np.ndarray,
) -> HistogramBins:
    """Build a histogram of the values that fall within ``spans``, which must be sorted and non-overlapping."""
    # Complex numbers sort by their real part first, so one search finds node, feature and range.
    span_keys = spans.slot * 2.0**20 + spans.candidate
    value_keys = slot * 2.0**20 + candidate
    span_idx = (
        np.searchsorted(
            span_keys + 1j * spans.low, value_keys + 1j * values, side="right"
        )
        - 1
    )
    in_span = np.flatnonzero(
        (span_idx >= 0)
        & (span_keys[span_idx] == value_keys)
        & (values <= spans.high[span_idx])
    )
    span_idx = span_idx[in_span]
    values = values[in_span]

    low_bits = _to_sortable_uint(spans.low)
    bit_length = np.frexp((_to_sortable_uint(spans.high) - low_bits).astype(float))[1]
    shift = np.maximum(
        bit_length - np.where(_is_high_cardinality(spans), _CROWDED_BITS, _SPARSE_BITS),
        0,
    )
    bin_idx = (_to_sortable_uint(values) - low_bits[span_idx]) >> shift[
        span_idx
    ].astype(np.uint64)
    return merge_histograms(
        HistogramBins(
            make_bin_keys(span_idx, bin_idx), stats[:, in_span], values, values
        )
    )


def estimate_histogram_bytes(spans: Spans) -> int:
    """Estimate the maximum size in bytes of the result of ``build_span_histogram``."""
    return int(_max_new_bins(spans).sum()) * 8 * (len(spans.whole) + 3)


def build_initial_spans(bins: HistogramBins, candidates_per_node: int) -> Spans:
    """Build the non-empty spans, indexed by node and then candidate, from bins covering all rows of their nodes."""
    starts = find_run_starts(get_span_indices(bins))
    totals = np.add.reduceat(bins.amounts, starts, axis=-1)
    inf = np.full(len(starts), np.inf)
    slot, candidate = np.divmod(get_span_indices(bins)[starts], candidates_per_node)
    return Spans(
        slot,
        candidate,
        -inf,
        inf,
        totals[COUNT],
        totals,
        np.zeros_like(totals),
        inf,
        inf,
    )


def evaluate_splits(
    bins: HistogramBins, spans: Spans, min_weight: float = 0
) -> tuple[Splits, Spans]:
    """Return each node's best split between bins, and the bins that may contain a better one.

    ``spans`` must hold only the non-empty spans. A valid split leaves at least ``min_weight`` on both sides. Nodes
    without a valid split get a decrease of ``NO_SPLIT``.
    """
    starts = find_run_starts(get_span_indices(bins))
    span_idx = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(bins.key)))
    totals = spans.whole[:, span_idx]
    cumulative = spans.before[:, span_idx] + segmented_cumsum(bins.amounts, starts)
    is_valid = (
        np.minimum(cumulative[WEIGHT], totals[WEIGHT] - cumulative[WEIGHT])
        >= min_weight
    )
    is_valid[starts - 1] = False
    decreases = np.where(is_valid, decrease_of(cumulative, totals), NO_SPLIT)
    best = _argmax_per_group(spans.slot[span_idx], decreases)
    threshold = midpoint(bins.high[best], bins.low[best + is_valid[best]])
    splits = Splits(
        spans.slot[span_idx[best]],
        spans.candidate[span_idx[best]],
        threshold,
        totals[:, best],
        cumulative[:, best],
        decreases[best],
    )

    splittable = np.flatnonzero(bins.low < bins.high)
    bin_stats = bins.amounts[:, splittable]
    totals = totals[:, splittable]
    cumulative = cumulative[:, splittable]
    preceding = cumulative - bin_stats
    upper_bound = gini_decrease_upper_bound(preceding, bin_stats, totals)
    if min_weight > 1:
        # The bound only holds if both edges of a bin are valid splits.
        min_left = min_weight
        max_left = totals[WEIGHT] - min_weight
        upper_bound[
            (preceding[WEIGHT] < min_left) | (cumulative[WEIGHT] > max_left)
        ] = np.inf
        upper_bound[
            (cumulative[WEIGHT] <= min_left) | (preceding[WEIGHT] >= max_left)
        ] = -np.inf
    parent_idx = span_idx[splittable]
    location = (
        spans.slot[parent_idx],
        spans.candidate[parent_idx],
        bins.low[splittable],
        bins.high[splittable],
    )
    child_spans = Spans(
        *location,
        bin_stats[COUNT],
        totals,
        preceding,
        upper_bound,
        spans.variety[parent_idx],
    )
    return splits, prune_spans(child_spans, splits)


def prune_spans(spans: Spans, splits: Splits) -> Spans:
    """Drop spans that cannot match their node's best split. ``splits`` has one entry per node, sorted by slot."""
    return select(
        spans,
        spans.promise
        >= splits.decrease[np.searchsorted(splits.slot, spans.slot)] - GINI_TOLERANCE,
    )


def select_best_splits(split_tables: Sequence[Splits]) -> Splits:
    """Return each node's best split, breaking ties by first candidate and then by smallest threshold."""
    splits = joined(split_tables)
    splits = select(
        splits, np.lexsort((splits.threshold, splits.candidate, splits.slot))
    )
    return select(splits, _argmax_per_group(splits.slot, splits.decrease))


class SplitSearch:
    """Branch-and-bound split search. While ``unfinished``, evaluate ``next_spans`` and pass the results to ``note``."""

    def __init__(self, splits: Splits, spans: Spans):
        self.cuts = splits
        self._waiting = prune_spans(spans, splits)

    @property
    def unfinished(self) -> bool:
        """Whether any span may still contain a better split."""
        return len(self._waiting.slot) > 0

    def next_spans(self) -> Spans:
        """Pop the spans with the highest upper bounds that fit the bin budget, sorted for ``build_span_histogram``."""
        pending = select(
            self._waiting, np.argsort(-self._waiting.promise, kind="stable")
        )
        count = np.searchsorted(_max_new_bins(pending).cumsum(), _CELLS_PER_PASS)
        spans, self._waiting = select(pending, slice(count)), select(
            pending, slice(count, None)
        )
        return select(spans, np.lexsort((spans.low, spans.candidate, spans.slot)))

    def note(self, splits: Splits, spans: Spans) -> None:
        """Update the search with the results of ``evaluate_splits``."""
        self.cuts = select_best_splits([self.cuts, splits])
        self._waiting = prune_spans(joined([self._waiting, spans]), self.cuts)


def init_split_search(
    stats: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    bound: Callable[..., np.ndarray],
    variety: np.ndarray,
) -> SplitSearch:
    """Start a search from histograms with axes (statistic, node, feature, bin).

    ``low`` and ``high`` enclose the values in each bin of each node. ``bound`` is a function like
    ``gini_decrease_upper_bound``, and ``variety`` is the approximate cardinality of each feature.
    """
    cumulative = stats.cumsum(axis=-1)
    non_empty = stats[COUNT] > 0
    totals = np.broadcast_to(cumulative[..., -1:], cumulative.shape)
    decreases = np.where(
        non_empty & (cumulative[COUNT] < totals[COUNT]),
        decrease_of(cumulative, totals),
        NO_SPLIT,
    )
    slots = np.repeat(np.arange(len(decreases)), decreases[0].size)
    node, feature, last_bin = idx = np.unravel_index(
        _argmax_per_group(slots, decreases.ravel()), decreases.shape
    )
    next_bin = (
        non_empty[node, feature] & (np.arange(decreases.shape[-1]) > last_bin[:, None])
    ).argmax(axis=1)
    threshold = midpoint(*np.nan_to_num([high[idx], low[node, feature, next_bin]]))
    splits = Splits(
        node, feature, threshold, totals[:, *idx], cumulative[:, *idx], decreases[idx]
    )

    splittable = (stats[COUNT] > 1) & (low < high)
    preceding = cumulative - stats
    upper_bound = bound(preceding, stats, totals) if splittable.any() else decreases
    idx = np.nonzero(
        splittable & (upper_bound >= splits.decrease[:, None, None] - GINI_TOLERANCE)
    )
    location = *idx[:2], low[idx], high[idx]
    return SplitSearch(
        splits,
        Spans(
            *location,
            stats[COUNT][idx],
            totals[:, *idx],
            preceding[:, *idx],
            upper_bound[idx],
            variety[idx[1]],
        ),
    )


def decrease_of(left: Sequence[np.ndarray], totals: np.ndarray) -> np.ndarray:
    """Compute a split's Gini decrease from its left-side statistics; 0 if either side has no weight."""
    left_weight = np.maximum(left[WEIGHT], 1e-300)
    right_weight = np.maximum(totals[WEIGHT] - left[WEIGHT], 1e-300)
    right_positives = np.clip(totals[POSITIVE] - left[POSITIVE], 0, right_weight)
    return gini_decrease(
        left_weight,
        np.clip(left[POSITIVE], 0, left_weight),
        right_weight,
        right_positives,
    )


def gini_decrease_upper_bound(
    preceding: np.ndarray, bin_stats: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Bound the Gini decrease of any split inside a bin that beats its edges. Pure bins have none and get -inf."""
    positives = bin_stats[POSITIVE]
    negatives = bin_stats[WEIGHT] - bin_stats[POSITIVE]
    positives_first = decrease_of(
        (preceding[POSITIVE] + positives, preceding[WEIGHT] + positives), totals
    )
    negatives_first = decrease_of(
        (preceding[POSITIVE], preceding[WEIGHT] + negatives), totals
    )
    return np.where(
        (positives > 0) & (negatives > 0),
        np.maximum(positives_first, negatives_first),
        -np.inf,
    )


def midpoint(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the midpoint of two values, kept strictly below ``upper`` even for adjacent floats."""
    return np.minimum(lower / 2 + upper / 2, np.nextafter(upper, lower))


def _is_high_cardinality(spans: Spans) -> np.ndarray:
    """Return whether each span may have too many distinct values for one bin per value."""
    return (spans.rows > 2**_CROWDED_BITS) & (spans.variety > _SMALL_INPUT_THRESHOLD)


def _max_new_bins(spans: Spans) -> np.ndarray:
    """Return how many bins each span can add to those of earlier spans, capped per node by feature cardinality."""
    num_bins = np.where(_is_high_cardinality(spans), 2.0**_CROWDED_BITS, spans.rows)
    span_keys = spans.slot * 2.0**20 + spans.candidate
    order = span_keys.argsort(kind="stable")
    preceding_bins = (
        segmented_cumsum(num_bins[order], find_run_starts(span_keys[order]))
        - num_bins[order]
    )
    num_bins[order] = np.clip(spans.variety[order] - preceding_bins, 0, num_bins[order])
    return num_bins


def _to_sortable_uint(values: np.ndarray) -> np.ndarray:
    """Map doubles to unsigned integers with the same sort order."""
    bits = (values + 0.0).view(np.int64)
    return (bits ^ (bits >> 63 | np.int64(-(2**63)))).view(np.uint64)


def _argmax_per_group(slot: np.ndarray, decrease: np.ndarray) -> np.ndarray:
    """For each run of equal slots, return the first index whose decrease is within tolerance of the maximum."""
    starts = find_run_starts(slot)
    group_max = np.repeat(
        np.maximum.reduceat(decrease, starts), np.diff(starts, append=len(slot))
    )
    tied = np.flatnonzero(decrease >= group_max - GINI_TOLERANCE)
    return tied[find_run_starts(slot[tied])]
