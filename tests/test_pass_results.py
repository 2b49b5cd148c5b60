"""The data a booster collects to the driver in each pass does not grow with the number of tasks."""

import pickle

import numpy as np
import pytest
from pyspark import RDD

from tests.support import make_examples_df, scores_by_id
from touchline import models
from touchline.models.base import TrainingSets


@pytest.mark.parametrize(
    "booster",
    [
        models.LeafwiseBoosting(trees=2, max_leaves=3, max_bins=200),
        models.GradientBoosting(trees=2, max_depth=2),
    ],
    ids=lambda booster: type(booster).__name__,
)
def test_large_histograms_are_aggregated_before_collect(spark, monkeypatch, booster):
    rng = np.random.default_rng(9)
    features = 1.0 * rng.integers(0, 200, size=(900, 40))
    examples_df = make_examples_df(
        spark,
        features,
        (features[:, 0] + rng.normal(scale=80, size=900) > 100).astype(int),
    )
    two_task_scores = scores_by_id(booster.fit(examples_df).transform(examples_df))

    original_collect, collected = RDD.collect, []
    monkeypatch.setattr(TrainingSets, "tasks", lambda self, visits=1: 5)
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: (collected.append(original_collect(rdd)), collected[-1])[1],
    )
    model = booster.fit(examples_df)
    assert set(map(len, collected)) == {1}
    np.testing.assert_allclose(
        scores_by_id(model.transform(examples_df)), two_task_scores, atol=1e-12
    )


def test_collected_histograms_omit_empty_bins(spark, monkeypatch):
    rng = np.random.default_rng(10)
    features = np.column_stack(
        [rng.normal(size=300), rng.integers(0, 3, size=(300, 39))]
    )
    original_collect, collected = RDD.collect, []
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: (collected.append(original_collect(rdd)), collected[-1])[1],
    )
    booster = models.LeafwiseBoosting(trees=1, max_leaves=2)
    booster.fit(make_examples_df(spark, features, (features[:, 0] > 0).astype(int)))
    dense_histogram_bytes = 3 * 8 * features.shape[1] * booster.max_bins
    assert (
        max(len(pickle.dumps(result)) for results in collected for result in results)
        < dense_histogram_bytes / 4
    )
