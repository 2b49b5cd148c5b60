"""Gini impurity calculations for both Spark columns and NumPy arrays."""

from typing import TypeVar

import numpy as np
from pyspark.sql import Column

Amount = TypeVar("Amount", Column, np.ndarray)

# Impurity decreases within this tolerance are treated as ties, to allow for rounding error.
GINI_TOLERANCE = 1e-12


def gini_decrease(
    left_count: Amount,
    left_positives: Amount,
    right_count: Amount,
    right_positives: Amount,
) -> Amount:
    """Return a node's Gini impurity, 2p(1-p), minus the size-weighted impurity of its two non-empty children.

    The difference is rewritten as a product to avoid catastrophic cancellation and negative results.
    """
    total = left_count + right_count
    rate_diff = left_positives / left_count - right_positives / right_count
    return 2 * (left_count / total) * (right_count / total) * rate_diff * rate_diff
