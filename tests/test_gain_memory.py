"""The driver computes split gains for the nodes of all folds in small batches to limit memory use."""

import tracemalloc
from types import SimpleNamespace

import numpy as np

from touchline import models


def test_split_gain_peak_memory_is_below_histogram_size():
    histograms = (
        np.random.default_rng(1).integers(1, 9, size=(3, 320, 41, 32)).astype(float)
    )
    stage = SimpleNamespace(histograms=lambda nodes: histograms.take(nodes, axis=1))
    tracemalloc.start()
    try:
        gains = models.DepthwiseBoosting().gains(stage, np.arange(320))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()

    left = histograms.cumsum(axis=-1)
    total = histograms.sum(axis=-1, keepdims=True)
    left_score, right_score, parent_score = (
        sums[1] ** 2 / (sums[2] + 1) for sums in (left, total - left, total)
    )
    np.testing.assert_allclose(
        gains, left_score + right_score - parent_score, atol=1e-12
    )
    assert peak_bytes < histograms.nbytes
