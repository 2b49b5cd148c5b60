"""Each pass's closure captures the trees built since the last checkpoint, and the driver keeps one copy per pass."""

import numpy as np
from pyspark import cloudpickle

from tests.support import make_examples_df
from touchline import models
from touchline.models.base import TrainingSets
from touchline.models.blocks import Blocks


def test_serialised_closure_uses_few_bytes_per_tree_node(spark, monkeypatch):
    rng = np.random.default_rng(8)
    training_sets = TrainingSets.per_fold(
        make_examples_df(spark, rng.normal(size=(600, 8)), rng.integers(0, 2, 600))
    )
    original_update = Blocks._update
    closure_sizes = []

    def update_and_record_size(blocks, update_fn):
        original_update(blocks, update_fn)
        closure_sizes.append(len(cloudpickle.dumps(blocks._states.func)))

    monkeypatch.setattr(Blocks, "_update", update_and_record_size)
    fitted_models = models.SymmetricBoosting(trees=3, max_depth=7).learn(training_sets)
    assert max(closure_sizes) < 16 * sum(
        len(tree.left) for model in fitted_models for tree in model.stages
    )
