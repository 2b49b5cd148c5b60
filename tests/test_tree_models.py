"""Check that the distributed tree learners match reference implementations that use exhaustive split search."""

import itertools
from dataclasses import replace

import numpy as np
import pytest

from tests.support import make_examples_df, scores_by_id
from touchline import models
from touchline.models.base import TrainingSets
from touchline.models.blocks import Blocks


@pytest.fixture(scope="module")
def graded():
    """Low-cardinality features for which binning is lossless. The fourth is noise and the fifth is constant."""
    rng = np.random.default_rng(4)
    features = np.column_stack([rng.integers(0, 9, size=(700, 4)), np.ones(700)])
    signal = features[:, 0] + 0.5 * features[:, 1] - 0.4 * np.abs(features[:, 2] - 4)
    return features, (signal + rng.normal(scale=1.5, size=700) > 6).astype(int)


def all_splits(features, row_mask):
    for feature_idx in range(features.shape[1]):
        values = np.unique(features[row_mask, feature_idx])
        for threshold in (values[:-1] + values[1:]) / 2:
            yield feature_idx, threshold, features[:, feature_idx] <= threshold


def fit_reference_boosting(booster, features, target):
    margin = np.full(len(features), np.log(target.mean() / (1 - target.mean())))
    all_rows = np.ones(len(features), bool)
    split_counts = np.zeros(features.shape[1], int)

    def node_score(mask):
        first_order = isinstance(booster, models.GradientBoosting)
        return gradient[mask].sum() ** 2 / (
            mask.sum() if first_order else hessian[mask].sum() + booster.leaf_penalty
        )

    def gain(leaf, left):
        children = (leaf & left, leaf & ~left)
        if any(
            c.sum() < booster.min_leaf_rows
            or hessian[c].sum() < booster.min_leaf_hessian
            for c in children
        ):
            return 0
        return sum(map(node_score, children)) - node_score(leaf)

    def find_best_split(leaves):
        splits = (
            (sum(gain(leaf, left) for leaf in leaves), f, left)
            for f, _, left in all_splits(features, all_rows)
        )
        return max(splits, key=lambda split: split[0])

    def apply_split(leaf, split):
        if split[0] <= 1e-9:
            return [leaf]
        split_counts[split[1]] += 1
        return [leaf & split[2], leaf & ~split[2]]

    for _ in range(booster.trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian, leaves = p - target, p * (1 - p), [all_rows]
        if isinstance(booster, models.LeafwiseBoosting):
            for _ in range(booster.max_leaves - 1):
                leaves.sort(key=lambda leaf: find_best_split([leaf])[0])
                leaves[-1:] = apply_split(leaves[-1], find_best_split(leaves[-1:]))
        else:
            for _ in range(booster.max_depth):
                level_split = (
                    find_best_split(leaves)
                    if isinstance(booster, models.SymmetricBoosting)
                    else None
                )
                leaves = [
                    node
                    for leaf in leaves
                    for node in apply_split(
                        leaf, level_split or find_best_split([leaf])
                    )
                ]
        for leaf in leaves:
            margin[leaf] -= (
                booster.learning_rate
                * gradient[leaf].sum()
                / (hessian[leaf].sum() + booster.leaf_penalty)
            )
    return 1 / (1 + np.exp(-margin)), split_counts


@pytest.mark.parametrize(
    "booster",
    [
        models.GradientBoosting(trees=35, max_depth=2),
        models.DepthwiseBoosting(trees=5, max_depth=4),
        models.LeafwiseBoosting(trees=5, max_leaves=9),
        models.SymmetricBoosting(trees=5, max_depth=3),
    ],
    ids=lambda booster: type(booster).__name__,
)
def test_boosting_matches_reference_implementation(spark, graded, booster):
    examples = make_examples_df(spark, *graded)
    model = booster.fit(examples)
    expected_scores, expected_split_counts = fit_reference_boosting(booster, *graded)
    np.testing.assert_allclose(
        scores_by_id(model.transform(examples)), expected_scores, atol=1e-9
    )
    np.testing.assert_array_equal(model.split_counts(), expected_split_counts)
    importances = model.gain_shares()
    assert (
        importances.sum() == pytest.approx(1)
        and importances.argmax() == 0
        and importances[-1] == 0
    )


def test_boosting_is_unaffected_by_cache_eviction(spark, graded, monkeypatch):
    booster = models.GradientBoosting(trees=40, max_depth=1)
    examples = make_examples_df(spark, *graded)
    summarize = Blocks.summarize
    pass_counter = itertools.count(1)

    def summarize_with_cache_eviction(blocks, map_fn, reduce_fn):
        if next(pass_counter) in (5, 20, 38):
            for cached_rdd in list(
                spark.sparkContext._jsc.getPersistentRDDs().values()
            ):
                cached_rdd.unpersist(True)
        return summarize(blocks, map_fn, reduce_fn)

    monkeypatch.setattr(Blocks, "summarize", summarize_with_cache_eviction)
    scores = scores_by_id(booster.fit(examples).transform(examples))
    np.testing.assert_allclose(
        scores, fit_reference_boosting(booster, *graded)[0], atol=1e-9
    )


def weighted_gini(weights, target):
    positive_rate = weights @ target / weights.sum()
    return weights.sum() * 2 * positive_rate * (1 - positive_rate)


@pytest.fixture(scope="module")
def continuous():
    """Features with unique values. One spans many orders of magnitude, and one varies only in its last digits."""
    rng = np.random.default_rng(12)
    samples = rng.normal(size=(400, 3))
    target = (samples @ [1, 0.8, -0.8] + rng.normal(size=400) > 0.5).astype(int)
    return (
        np.column_stack(
            [samples[:, 0], np.exp(9 * samples[:, 1]), 1e6 + 1e-4 * samples[:, 2]]
        ),
        target,
    )


def test_gradient_boosting_finds_exact_thresholds_with_coarse_bins(spark, continuous):
    booster = models.GradientBoosting(trees=3, max_bins=4)
    examples = make_examples_df(spark, *continuous)
    scores = scores_by_id(booster.fit(examples).transform(examples))
    np.testing.assert_allclose(
        scores, fit_reference_boosting(booster, *continuous)[0], atol=1e-9
    )


def test_discrete_features_use_one_pass_per_level_and_midpoint_thresholds(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    features = 2.0 * rng.geometric(0.08, size=(600, 2))
    target = (features.sum(axis=1) + rng.normal(scale=20, size=600) > 60).astype(int)
    examples = make_examples_df(spark, features, target)
    summarize = Blocks.summarize
    pass_counter = itertools.count()
    monkeypatch.setattr(
        Blocks, "summarize", lambda *args: (next(pass_counter), summarize(*args))[1]
    )
    booster = models.GradientBoosting(trees=3, max_bins=20)
    model = booster.fit(examples)
    scores = scores_by_id(model.transform(examples))
    np.testing.assert_allclose(
        scores, fit_reference_boosting(booster, features, target)[0], atol=1e-9
    )
    assert next(pass_counter) == booster.trees * booster.max_depth + 2

    for tree in model.stages:
        rows = {0: features}
        for node in np.flatnonzero(tree.left > 0):
            values = rows[node][:, tree.feature[node]]
            left = values <= tree.cut[node]
            assert tree.cut[node] == (values[left].max() + values[~left].min()) / 2
            rows[tree.left[node]], rows[tree.left[node] + 1] = (
                rows[node][left],
                rows[node][~left],
            )


def test_each_fold_stops_early_when_validation_loss_stops_improving(spark, graded):
    booster = models.SymmetricBoosting(max_depth=2, learning_rate=1.0, patience=3)
    for model in booster.learn(TrainingSets.per_fold(make_examples_df(spark, *graded))):
        assert (
            len(model.stages)
            == len(model.losses)
            == model.used + 3
            == model.losses[:, 1].argmin() + 4
        )
