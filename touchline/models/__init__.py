"""Binary classifiers that train on DataFrames of ``features`` (array of doubles) and ``target`` (0 or 1)."""

from touchline.models.base import Classifier, Model
from touchline.models.boosting import (
    DepthwiseBoosting,
    GradientBoosting,
    LeafwiseBoosting,
    SymmetricBoosting,
)
from touchline.models.linear import KernelSvm, Logistic, SparkEstimator
from touchline.runtime import DEFAULT_SEED

__all__ = [
    "Classifier",
    "DepthwiseBoosting",
    "GradientBoosting",
    "KernelSvm",
    "LeafwiseBoosting",
    "Logistic",
    "Model",
    "SparkEstimator",
    "SymmetricBoosting",
]
