"""The split search within bins scales with feature cardinality rather than row count."""

import itertools

import numpy as np
import pytest
from touchline.models import cuts


def make_spans(
    slot: list, candidate: list, low: list, high: list, rows: int, variety: list | int
) -> cuts.Spans:
    ones = np.ones(len(slot))
    zero_sums = np.zeros((3, len(slot)))
    keys_and_bounds = np.array(slot), np.array(candidate), ones * low, ones * high
    return cuts.Spans(
        *keys_and_bounds, ones * rows, zero_sums, zero_sums, ones, ones * variety
    )


@pytest.mark.parametrize(("variety", "single"), [(30, True), (10**6, False)])
def test_large_span_has_one_cell_per_value_only_at_low_cardinality(variety, single):
    values = np.arange(30) - 10.5
    zeros = np.zeros(30, int)
    spans = make_spans([0], [0], [-11], [19], rows=10**7, variety=variety)
    cells = cuts.build_span_histogram(spans, zeros, zeros, values, np.ones((3, 30)))
    assert (cells.low == cells.high).all() == single


def test_high_cardinality_spans_are_spread_across_passes(monkeypatch):
    monkeypatch.setattr(cuts, "_CELLS_PER_PASS", 2_500)
    spans = make_spans(
        [0] * 6,
        [0, 1] * 3,
        [0, 0, 2, 2, 4, 4],
        [1, 1, 3, 3, 5, 5],
        rows=1_000,
        variety=[30, 10**6] * 3,
    )
    search = cuts.SplitSearch(cuts.Splits(*np.zeros((6, 1), int)), spans)
    assert [search.next_spans().candidate.tolist() for _ in range(2)] == [
        [0, 0, 0, 1, 1],
        [1],
    ]
    assert not search.unfinished
