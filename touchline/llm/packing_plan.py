"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

Lengths are rounded up into a few hundred size classes. All combinations of up to three classes that exactly fill a
window are enumerated, and NNLS finds the repeat counts that best match the histogram. The counts are rounded, actual
lengths are allocated to each combination, and the remaining pieces are packed greedily. Some histograms cannot be
packed tightly, for example when most pieces are just over half a window long. In that case the least-filled sequences
are concatenated without padding. Runtime and plan size depend only on the window size, not on the number of pieces.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np

_NUM_LENGTH_CLASSES = 256
_TOLERANCE = 1e-9


class Layout(NamedTuple):
    """A layout shared by ``repeats`` sequences: ``runs`` of (length, piece count) and ``room`` unused positions."""

    room: int
    runs: tuple[tuple[int, int], ...]
    repeats: int


class Slot(NamedTuple):
    """Placement of a rank range of equal-length pieces: ``per_repeat`` pieces every ``stride`` positions.

    Ranks are counted per length. Positions are global token offsets into the concatenation of all sequences.
    """

    slot_length: int
    first_rank: int
    end_rank: int
    first_position: int
    per_repeat: int
    stride: int


def plan_layouts(histogram: Mapping[int, int], window: int) -> list[Layout]:
    """Return layouts that hold exactly the pieces in the histogram. Lengths must be between 1 and ``window``."""
    num_classes = min(_NUM_LENGTH_CLASSES, window)
    available = Counter(histogram)
    lengths_by_class = [[] for _ in range(num_classes + 1)]
    class_counts = np.zeros(num_classes + 1)
    for length in sorted(available, reverse=True):
        size_class = math.ceil(length * num_classes / window)
        lengths_by_class[size_class].append(length)
        class_counts[size_class] += available[length]

    combinations = exact_fit_combinations(num_classes)
    repeats = np.rint(solve_repeats(combinations, class_counts)).astype(np.int64)
    layouts = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        candidate_lengths = [
            lengths_by_class[size_class]
            for size_class in combinations[index]
            if size_class
        ]
        layouts += _allocate_combination(
            candidate_lengths, int(repeats[index]), available, window
        )
    return _pack_greedily(layouts, available, window)


def exact_fit_combinations(num_classes: int) -> np.ndarray:
    """Return all non-decreasing triples that sum to ``num_classes``, where 0 means no piece."""
    first_two = (
        (a, b)
        for a in range(num_classes // 3 + 1)
        for b in range(a, (num_classes - a) // 2 + 1)
    )
    return np.array([(a, b, num_classes - a - b) for a, b in first_two])


def solve_repeats(combinations: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Find the non-negative repeat counts that best fit ``class_counts``, using the Lawson-Hanson active-set method.

    Squared residuals are weighted by size class, because long pieces are harder to place afterwards.
    """
    weights = np.sqrt(np.arange(len(class_counts)) / len(class_counts))
    scale = max(class_counts.max(), 1)
    target = weights * class_counts / scale
    active = np.zeros(0, int)
    coeffs = np.zeros(0)
    columns = np.zeros((0, len(class_counts)))
    # The solver converges well before this iteration limit, unless rounding errors make it cycle at the optimum.
    for _ in range(10 * len(class_counts)):
        gradient = (weights * (target - coeffs @ columns))[combinations].sum(axis=1)
        gradient[active] = 0
        best = gradient.argmax()
        if gradient[best] <= _TOLERANCE:
            break
        active = np.append(active, best)
        coeffs = np.append(coeffs, 0)
        columns = np.vstack(
            [
                columns,
                weights * np.bincount(combinations[best], minlength=len(class_counts)),
            ]
        )
        while (
            unconstrained := np.linalg.solve(columns @ columns.T, columns @ target)
        ).min(initial=1) < 0:
            step_sizes = np.divide(
                coeffs,
                coeffs - unconstrained,
                out=np.full(len(unconstrained), np.inf),
                where=unconstrained < 0,
            )
            coeffs = np.maximum(coeffs + step_sizes.min() * (unconstrained - coeffs), 0)
            keep_mask = np.arange(len(coeffs)) != step_sizes.argmin()
            active = active[keep_mask]
            coeffs = coeffs[keep_mask]
            columns = columns[keep_mask]
        coeffs = unconstrained
    repeats = np.zeros(len(combinations))
    repeats[active] = coeffs * scale
    return repeats


def _allocate_combination(
    candidate_lengths: list[list[int]], repeats: int, available: Counter, window: int
) -> Iterator[Layout]:
    """Consume pieces from ``available`` to fill a combination up to ``repeats`` times, stopping if a class runs out."""
    while repeats:
        selected = Counter()
        for lengths in candidate_lengths:
            length = next(
                (length for length in lengths if available[length] > selected[length]),
                None,
            )
            if length is None:
                return
            selected[length] += 1
        num_sequences = min(
            repeats,
            *(
                available[length] // per_repeat
                for length, per_repeat in selected.items()
            ),
        )
        available.subtract(
            {
                length: per_repeat * num_sequences
                for length, per_repeat in selected.items()
            }
        )
        repeats -= num_sequences
        yield Layout(
            window - sum(selected.elements()), tuple(selected.items()), num_sequences
        )


def _pack_greedily(
    layouts: list[Layout], available: Counter, window: int
) -> list[Layout]:
    """Pack the remaining pieces with best-fit decreasing, handling equal lengths and identical sequences in bulk."""
    layouts = sorted(layouts)
    for length, remaining in sorted(available.items(), reverse=True):
        while remaining:
            index = bisect_left(layouts, length, key=lambda layout: layout.room)
            best_fit = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(window, (), remaining)
            )
            per_repeat = min(best_fit.room // length, remaining)
            num_sequences = min(best_fit.repeats, remaining // per_repeat)
            remaining -= per_repeat * num_sequences
            insort(
                layouts,
                Layout(
                    best_fit.room - per_repeat * length,
                    (*best_fit.runs, (length, per_repeat)),
                    num_sequences,
                ),
            )
            if best_fit.runs and num_sequences < best_fit.repeats:
                insort(
                    layouts, best_fit._replace(repeats=best_fit.repeats - num_sequences)
                )
    return layouts


def assign_slots(
    layouts: list[Layout], window: int, max_padding: float
) -> Iterator[Slot]:
    """Order sequences from most to least filled, and assign each length's rank ranges to positions.

    Sequences keep their padding until it totals ``max_padding`` times the token count. The remaining sequences are
    concatenated without padding if that saves at least one sequence, so their pieces may cross a window boundary.
    """
    layouts = sorted(layouts)
    total_tokens = sum((window - layout.room) * layout.repeats for layout in layouts)
    cumulative_padding = [
        0,
        *accumulate(layout.room * layout.repeats for layout in layouts),
    ]
    num_padded = bisect_right(cumulative_padding, max_padding * total_tokens) - 1
    if cumulative_padding[-1] - cumulative_padding[num_padded] < window:
        num_padded = len(layouts)

    next_rank, start = Counter(), 0
    for index, layout in enumerate(layouts):
        position = start
        stride = window if index < num_padded else window - layout.room
        for length, per_repeat in layout.runs:
            first_rank = next_rank[length]
            next_rank[length] += per_repeat * layout.repeats
            yield Slot(
                length, first_rank, next_rank[length], position, per_repeat, stride
            )
            position += per_repeat * length
        start += stride * layout.repeats
