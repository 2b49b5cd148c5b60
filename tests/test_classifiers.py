"""Tests for behaviour shared by all classifiers, and for the classifiers backed by Spark ML."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    make_examples_df,
    grow_reference_tree,
    logistic_scores,
    scores_by_id,
    solve_logistic,
)
from touchline import models


def reference_tree_scores(features, target, test_mask):
    nodes = {
        path: rest
        for path, *rest in grow_reference_tree(features[~test_mask], target[~test_mask])
    }

    def predict_proba(x, path="T"):
        num_rows, positives, feature, threshold = nodes[path]
        return (
            positives / num_rows
            if feature is None
            else predict_proba(x, path + "LR"[int(x[feature] > threshold)])
        )

    return [predict_proba(x) for x in features[test_mask]]


@pytest.fixture(scope="module")
def tilted():
    rng = np.random.default_rng(6)
    features = rng.normal(size=(450, 3)) * [1, 2, 0.1] + [0, 5, 0]
    return features, (
        2 * features[:, 0] + features[:, 1] + rng.normal(size=450) > 6
    ).astype(int)


@pytest.mark.parametrize(
    ("column", "fault"),
    [
        ("target", "2"),
        ("target", "NULL"),
        ("features", "array(1D)"),
        ("features", "array(1D, 1D, NULL)"),
    ],
)
def test_fit_rejects_invalid_examples(spark, tilted, column, fault):
    examples_df = make_examples_df(spark, *tilted).withColumn(
        column, expr(f"if(id = 7, {fault}, {column})")
    )
    with pytest.raises(ValueError, match="Every example needs"):
        models.Logistic().fit(examples_df)


def test_logistic_regression_converges_to_regularised_optimum(spark, tilted):
    features = np.column_stack([tilted[0], np.full(450, 3.0)])
    target = tilted[1]
    examples_df = make_examples_df(spark, features, target)
    model = models.Logistic().fit(examples_df)
    optimum = solve_logistic(features, target)
    np.testing.assert_allclose([model.intercept, *model.weights], optimum, atol=1e-3)
    np.testing.assert_allclose(
        scores_by_id(model.transform(examples_df)),
        logistic_scores(optimum, features),
        atol=1e-4,
    )


def test_svm_warns_only_when_not_converged(spark, tilted, caplog):
    models.KernelSvm(landmarks=24).fit(make_examples_df(spark, *tilted))
    assert "missed its tolerance" not in caplog.text
    models.KernelSvm(landmarks=24, max_iterations=2).fit(
        make_examples_df(spark, *tilted)
    )
    assert "missed its tolerance" in caplog.text
