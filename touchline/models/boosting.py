"""Gradient-boosted trees trained on log loss, with four tree growth strategies.

Rows stay on the executors. Each pass sums the gradients and hessians of the active leaves per feature and bin,
and splits are chosen from those histograms, whose size does not depend on the number of rows (Chen and
Guestrin, 2016; Ke et al., 2017). Only the smaller child of a split is scanned; its sibling is derived by
histogram subtraction.
"""

import heapq
from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from touchline.functions.arrays import row_slices, to_matrix
from touchline.functions.parcels import from_parcel, to_parcel
from touchline.models import cuts
from touchline.models.base import Model, TrainingSets
from touchline.models.binning import (
    Bins,
    Block,
    Booster,
    count_in_spans,
    finish_search,
    leaves_of,
    sum_by_bin,
)
from touchline.models.blocks import Learner, Request, Step
from touchline.models.trees import LEAF, Trees

# Histogram axes are (statistic, node, feature, bin). _RISE is the sum of positive gradients, used for exact splits.
_ROWS, _GRADIENT, _HESSIAN, _RISE = range(4)
_MIN_GAIN = 1e-9
# Evaluating a node's splits takes about this many times the memory of its histogram.
_WORKING_COPIES = 4
# With early stopping, rows whose hash byte is below this value (about 10%) form the validation set.
_VALIDATION_BUCKETS = 26


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


@dataclass(frozen=True)
class _BlockOps:
    """Executor-side block operations for several training sets. The state is a margin matrix indexed by (set, row).

    ``owners`` holds the indices of the sets still being trained; tree ``t`` of a stage belongs to ``owners[t]``.
    """

    held_out: np.ndarray
    owners: np.ndarray
    kind: int
    watched_lots: int

    def trained_on(self, block: Block) -> np.ndarray:
        """Return a boolean mask of the training rows, indexed by (active set, row)."""
        return (block.fold != self.held_out[self.owners, None]) & (
            block.lot >= self.watched_lots
        )

    def advance(self, block: Block, margins: np.ndarray, trees: Trees) -> np.ndarray:
        """Return the margins after applying one more boosting stage."""
        margins = margins.copy()
        for root, set_idx in enumerate(self.owners):
            margins[set_idx] += trees.value.take(leaves_of(block, trees, root))
        return margins

    def losses(self, block: Block, margins: np.ndarray) -> np.ndarray:
        """Return the total loss and row count of the training and validation rows for each active set."""
        loss = np.logaddexp(
            0, np.where(block.target == 1, -1, 1) * margins[self.owners]
        )
        is_train = self.trained_on(block)
        is_held_out = block.fold == self.held_out[self.owners, None]
        masks = np.array(
            [is_train, ~is_train & ~is_held_out if self.watched_lots else is_held_out]
        )
        return np.array([(masks * loss).sum(axis=-1), masks.sum(axis=-1)])

    def histograms(
        self,
        block: Block,
        margins: np.ndarray,
        trees: Trees,
        leaves: np.ndarray,
        shape: tuple[int, ...],
    ) -> np.ndarray:
        """Build the histograms for the given leaves."""
        set_idx, row_idx, slot, gradient, hessian = self._in_leaves(
            block, margins, trees, leaves
        )
        return sum_by_bin(
            block,
            self.kind,
            set_idx,
            row_idx,
            slot,
            (None, gradient, hessian, gradient.clip(0)),
            shape,
        )

    def cells(
        self,
        block: Block,
        margins: np.ndarray,
        trees: Trees,
        leaves: np.ndarray,
        spans: cuts.Spans,
    ) -> tuple:
        """Aggregate split statistics for each cell of ``spans`` in the given leaves."""
        _, row_idx, slot, gradient, hessian = self._in_leaves(
            block, margins, trees, leaves
        )
        row_stats = _to_gini_stats([np.ones(len(row_idx)), gradient, hessian])
        return tuple(count_in_spans(spans, block, row_idx, slot, row_stats))

    def _in_leaves(
        self, block: Block, margins: np.ndarray, trees: Trees, leaves: np.ndarray
    ) -> tuple:
        slots = np.full(len(trees.left), -1)
        slots[leaves] = np.arange(len(leaves))
        leaf_ids = np.array(
            [leaves_of(block, trees, root) for root in range(len(self.owners))]
        )
        idx = np.flatnonzero(self.trained_on(block) & (slots >= 0).take(leaf_ids))
        tree = idx // len(block.fold)
        set_idx = self.owners.take(tree)
        row_idx = idx - tree * len(block.fold)
        slot = slots.take(leaf_ids.take(idx))
        probability = _sigmoid(margins.take(set_idx * len(block.fold) + row_idx))
        return (
            set_idx,
            row_idx,
            slot,
            probability - block.target[row_idx],
            probability * (1 - probability),
        )


def _to_gini_stats(sums: np.ndarray) -> np.ndarray:
    """Convert gradient sums to Gini split statistics.

    Least squares on the gradient is equivalent to Gini impurity on the soft label (1 + gradient) / 2.
    """
    return np.array(
        [
            (sums[_ROWS] + sums[_GRADIENT]) / 2,
            sums[_ROWS],
            sums[_GRADIENT],
            sums[_HESSIAN],
            sums[_ROWS],
        ]
    )


def _measure_pair(
    block: Block, margins: np.ndarray, first: Callable, second: Callable
) -> tuple:
    return first(block, margins), second(block, margins)


def _add_pairs(first: tuple, second: tuple) -> tuple:
    return first[0] + second[0], first[1] + second[1]


def _init_margins(block: Block, nothing: None, priors: np.ndarray) -> np.ndarray:
    return np.repeat(priors[:, None], len(block.fold), axis=1)


class _Stage:
    """The trees being built in one boosting stage, one per active training set, and their node statistics.

    ``ranges`` holds the value range of each bin and is only needed for exact splits.
    """

    def __init__(
        self, rows: _BlockOps, bins: Bins, ranges: np.ndarray | None, sum_count: int
    ):
        self.roots = np.arange(len(rows.owners))
        self.trees = Trees.of_leaves(self.roots)
        self.sums = np.zeros((3, 0))
        self._rows = rows
        self._bins = bins
        self._ranges = ranges
        self._sum_count = sum_count
        self._histograms: dict[int, np.ndarray] = {}

    def measure_roots(self, step: Step) -> Learner:
        """Update the margins and build the root histograms. Return the current mean training and validation losses."""
        measure = partial(
            _measure_pair, first=self._measure(self.roots), second=self._rows.losses
        )
        histograms, (loss, count) = yield Request(
            measure, _add_pairs, step, self._bytes_of(self.roots)
        )
        self._histograms = {root: histograms[:, root] for root in self.roots}
        self.sums = histograms[:_RISE, :, 0].sum(axis=-1)
        return loss / np.maximum(count, 1)

    def measure_children(self, parents: np.ndarray) -> Learner:
        """Build histograms for the children of ``parents`` in one pass and return the child nodes."""
        left = self.trees.left[parents]
        right_is_smaller = self.sums[_ROWS, left + 1] < self.sums[_ROWS, left]
        smaller = left + right_is_smaller
        larger = left + ~right_is_smaller
        smaller_histograms = yield Request(
            self._measure(smaller), np.add, size=self._bytes_of(smaller)
        )
        for index, parent in enumerate(parents):
            self._histograms[smaller[index]] = smaller_histograms[:, index]
            self._histograms[larger[index]] = (
                self._histograms.pop(parent) - smaller_histograms[:, index]
            )
        return np.concatenate([smaller, larger])

    def histograms(self, nodes: np.ndarray) -> np.ndarray:
        """Return the previously computed histograms for the given nodes."""
        return np.stack([self._histograms[node] for node in nodes], axis=1)

    def split_best(self, nodes: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Split each node at its highest-gain bin edge if the gain exceeds ``_MIN_GAIN``. Return the split nodes."""
        flat_gains = gains.reshape(len(nodes), -1)
        feature, last_bin = np.divmod(flat_gains.argmax(axis=1), gains.shape[-1])
        best_splits = zip(nodes, feature, last_bin, strict=True)
        left_sums = [
            self._histograms[node][:_RISE, feat, : end + 1].sum(axis=1)
            for node, feat, end in best_splits
        ]
        threshold = self._bins.edges[self._owner_of(nodes), feature, last_bin]
        return self._split(
            nodes,
            feature,
            threshold,
            flat_gains.max(axis=1),
            np.column_stack(left_sums),
        )

    def split_exactly(self, nodes: np.ndarray) -> Learner:
        """Split each node at the exact threshold that minimizes the squared error of the gradient.

        Only nodes whose gain exceeds ``_MIN_GAIN`` are split and returned.
        """
        sums = self.histograms(nodes)
        set_idx = self._owner_of(nodes)

        def compute_gain_bound(
            prefix_stats: np.ndarray, bin_stats: np.ndarray, node_stats: np.ndarray
        ) -> np.ndarray:
            """Return an upper bound on the impurity decrease of a split inside each bin.

            Part of a bin holds at most all its positive or all its negative gradients, each below 1 in magnitude.
            """
            pos_sum = sums[_RISE]
            neg_sum = sums[_GRADIENT] - sums[_RISE]
            bounds = []
            for left_grad, right_grad in ((pos_sum, neg_sum), (neg_sum, pos_sum)):
                for count in (
                    np.maximum(abs(left_grad), 1),
                    bin_stats[cuts.COUNT] - np.maximum(abs(right_grad), 1),
                ):
                    left = (
                        prefix_stats[cuts.POSITIVE] + (count + left_grad) / 2,
                        prefix_stats[cuts.WEIGHT] + count,
                    )
                    bounds.append(cuts.decrease_of(left, node_stats))
            return np.maximum.reduce(bounds)

        search = cuts.init_split_search(
            _to_gini_stats(sums),
            *self._ranges[:, set_idx],
            compute_gain_bound,
            self._bins.variety,
        )
        best = yield from finish_search(
            search, partial(self._rows.cells, trees=self.trees, leaves=nodes)
        )
        gain = 2 * best.whole[cuts.COUNT] * best.decrease
        return self._split(nodes, best.candidate, best.threshold, gain, best.left[1:-1])

    def _split(
        self,
        nodes: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        gain: np.ndarray,
        left_sums: np.ndarray,
    ) -> np.ndarray:
        should_split = gain > _MIN_GAIN
        self.trees.split(
            nodes[should_split],
            feature[should_split],
            threshold[should_split],
            gain[should_split],
        )
        child_sums = np.stack([left_sums, self.sums[:, nodes] - left_sums], axis=-1)[
            :, should_split
        ]
        self.sums = np.hstack([self.sums, child_sums.reshape(3, -1)])
        return nodes[should_split]

    def _owner_of(self, nodes: np.ndarray) -> np.ndarray:
        return self._rows.owners[self.trees.root[nodes]]

    def _bytes_of(self, leaves: np.ndarray) -> int:
        return self._sum_count * len(leaves) * self._bins.edges[0].nbytes

    def _measure(self, leaves: np.ndarray) -> Callable:
        shape = (self._sum_count, len(leaves), *self._bins.edges.shape[1:])
        return partial(
            self._rows.histograms, trees=self.trees, leaves=leaves, shape=shape
        )


@dataclass(frozen=True)
class BoostedTrees(Model):
    """A fitted ensemble that predicts the probability of target 1 from the first ``used`` entries of ``stages``.

    ``losses`` holds the mean training and validation log loss after each stage (0 if there are no validation rows).
    """

    width: int
    prior: float
    stages: list[Trees]
    losses: np.ndarray
    used: int

    def with_score(self, rows: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability of target 1.

        The query plan holds a copy of the trees for every cross-validation fold, so they are stripped and compressed.
        """
        prior, packed_trees = self.prior, to_parcel(
            [vars(tree.for_scoring()) for tree in self.stages[: self.used]]
        )

        @arrow_udf("double")
        def predict_proba(features: pa.Array) -> pa.Array:
            feature_matrix = to_matrix(features)
            stages = (Trees(**arrays) for arrays in from_parcel(packed_trees))
            leaf_values = (tree.value[tree.descend(feature_matrix)] for tree in stages)
            return pa.array(
                _sigmoid(sum(leaf_values, np.full(len(feature_matrix), prior)))
            )

        return rows.withColumn("score", predict_proba("features"))

    def split_counts(self) -> np.ndarray:
        """Return the number of splits on each feature."""
        split_features = np.concatenate(
            [tree.feature[tree.left != LEAF] for tree in self.stages[: self.used]]
        )
        return np.bincount(split_features, minlength=self.width)

    def gain_shares(self) -> np.ndarray:
        """Return each feature's fraction of the total split gain, or all zeros if there are no splits."""
        gains = sum(
            np.bincount(tree.feature, tree.gain, self.width)
            for tree in self.stages[: self.used]
        )
        return gains / (gains.sum() or 1)


@dataclass(frozen=True)
class _BaseBoosting(Booster):
    """Base class for boosters whose leaf values are Newton steps, with L2 regularization set by ``leaf_penalty``.

    Margins start from the class log odds, or from 0 if ``from_log_odds`` is false.

    ``patience`` enables early stopping. The validation set is about 10% of each training set, or its held-out fold
    if ``watch_held_out`` is set. Training stops after ``patience`` stages without an improvement in validation loss,
    and the model uses the stages up to and including the best one.
    """

    trees: int = 100
    learning_rate: float = 0.1
    leaf_penalty: float = 0.0
    min_leaf_rows: int = 1
    min_leaf_hessian: float = 0.0
    from_log_odds: bool = True
    patience: int | None = None
    watch_held_out: bool = False

    @abstractmethod
    def grow(self, stage: _Stage) -> Learner:
        """Grow the stage's trees to completion."""

    def sum_count(self) -> int:
        """Return the number of statistics needed per histogram bin."""
        return _HESSIAN + 1

    def gains(self, stage: _Stage, nodes: np.ndarray) -> np.ndarray:
        """Return the split gain for each (node, feature, bin), or 0 where a child would be too small."""
        sample_histogram = stage.histograms(nodes[:1])
        gains = np.empty((len(nodes), *sample_histogram.shape[2:]))
        for batch in row_slices(len(nodes), _WORKING_COPIES * sample_histogram.size):
            gains[batch] = self._gains_of(stage.histograms(nodes[batch]))
        return gains

    def _gains_of(self, histograms: np.ndarray) -> np.ndarray:
        left = histograms.cumsum(axis=-1)
        parent = left[..., -1:]
        right = parent - left
        is_valid = np.minimum(left[_ROWS], right[_ROWS]) >= self.min_leaf_rows
        if self.min_leaf_hessian:
            is_valid &= (
                np.minimum(left[_HESSIAN], right[_HESSIAN]) >= self.min_leaf_hessian
            )
        return np.where(
            is_valid, self._merit(left) + self._merit(right) - self._merit(parent), 0
        )

    def passes(self, sets: TrainingSets, bins: Bins) -> Learner:
        positive_rates = np.array(
            [sets.positives(fold) / sets.size(fold) for fold in sets.held_out]
        )
        priors = np.log(positive_rates / (1 - positive_rates)) * self.from_log_odds
        early_stopping = self.patience is not None and self.patience < self.trees
        validation_buckets = (
            _VALIDATION_BUCKETS if early_stopping and not self.watch_held_out else 0
        )
        stages: list[list[Trees]] = [[] for _ in priors]
        losses: list[list[np.ndarray]] = [[] for _ in priors]

        def count_used_stages(set_idx: int) -> int:
            return (
                int(np.argmin(np.array(losses[set_idx])[:, 1])) + 1
                if early_stopping
                else len(stages[set_idx])
            )

        def is_finished(set_idx: int) -> bool:
            num_stages = len(stages[set_idx])
            return num_stages == self.trees or (
                early_stopping
                and num_stages > 0
                and num_stages - count_used_stages(set_idx) >= self.patience
            )

        ranges = (
            (yield from bins.measure_ranges(sets.held_out)) if self.exact_cuts else None
        )
        active_sets, step = np.arange(len(priors)), partial(
            _init_margins, priors=priors
        )
        while len(active_sets):
            block_ops = _BlockOps(
                np.array(sets.held_out), active_sets, bins.kind, validation_buckets
            )
            stage = _Stage(block_ops, bins, ranges, self.sum_count())
            current_losses = yield from stage.measure_roots(step)
            for set_idx, loss in zip(active_sets, current_losses.T, strict=True):
                losses[set_idx] += [loss] * (
                    len(stages[set_idx]) - len(losses[set_idx])
                )
            if any(map(is_finished, active_sets)):
                active_sets, step = (
                    np.array(
                        [set_idx for set_idx in active_sets if not is_finished(set_idx)]
                    ),
                    None,
                )
                continue
            yield from self.grow(stage)
            stage.trees.value = (
                -self.learning_rate
                * stage.sums[_GRADIENT]
                / self._curvature(stage.sums)
            )
            for root, set_idx in enumerate(active_sets):
                stages[set_idx].append(stage.trees.only(root))
            step = partial(block_ops.advance, trees=stage.trees.for_scoring())

        return [
            BoostedTrees(
                sets.width,
                float(prior),
                stages[set_idx],
                np.array(losses[set_idx]),
                count_used_stages(set_idx),
            )
            for set_idx, prior in enumerate(priors)
        ]

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        """Return the loss reduction of a leaf with these sums, up to a constant factor."""
        return sums[_GRADIENT] ** 2 / self._curvature(sums)

    def _curvature(self, sums: np.ndarray) -> np.ndarray:
        return np.maximum(sums[_HESSIAN] + self.leaf_penalty, 1e-12)


@dataclass(frozen=True)
class _LevelwiseBoosting(_BaseBoosting):
    """Base class for boosters that grow all leaves of a level in one pass."""

    max_depth: int = 6

    def split(self, stage: _Stage, nodes: np.ndarray) -> Learner:
        """Split the nodes of one level and return those that were split."""
        yield from ()
        return stage.split_best(nodes, self.gains(stage, nodes))

    def grow(self, stage: _Stage) -> Learner:
        parents = yield from self.split(stage, stage.roots)
        for _ in range(self.max_depth - 1):
            if not len(parents):
                return
            children = yield from stage.measure_children(parents)
            parents = yield from self.split(stage, children)


@dataclass(frozen=True)
class GradientBoosting(_LevelwiseBoosting):
    """Shallow regression trees fitted to the gradient by least squares (Friedman, 2001).

    Split thresholds are exact: bins only guide the search, and any bin that could contain a better split is rescanned.
    """

    max_depth: int = 3
    max_bins: int = field(default=64, kw_only=True)
    exact_cuts = True

    def sum_count(self) -> int:
        return _RISE + 1

    def split(self, stage: _Stage, nodes: np.ndarray) -> Learner:
        return stage.split_exactly(nodes)


@dataclass(frozen=True)
class DepthwiseBoosting(_LevelwiseBoosting):
    """Second-order boosting with trees grown level by level."""

    learning_rate: float = 0.3
    leaf_penalty: float = 1.0
    min_leaf_hessian: float = 1.0


@dataclass(frozen=True)
class SymmetricBoosting(_LevelwiseBoosting):
    """Second-order boosting in which all nodes of a level share the split with the largest total gain.

    By default, it runs for up to 1,000 stages and stops early after 20 without an improvement in validation loss.
    """

    trees: int = 1_000
    patience: int | None = 20
    leaf_penalty: float = 3.0
    min_leaf_rows: int = 0

    def gains(self, stage: _Stage, nodes: np.ndarray) -> np.ndarray:
        gains = super().gains(stage, nodes)
        roots = stage.trees.root[nodes]
        for root in np.unique(roots):
            gains[roots == root] = gains[roots == root].mean(axis=0)
        return gains


@dataclass(frozen=True)
class LeafwiseBoosting(_BaseBoosting):
    """Second-order boosting that always splits the leaf with the largest gain next.

    A naive implementation needs one pass per split. Instead, each pass speculatively builds child histograms for
    all current best-first splits, and splits that are later displaced are pruned at the end. This produces the same
    tree in about one pass per level.
    """

    max_leaves: int = 31
    min_leaf_rows: int = 20
    min_leaf_hessian: float = 1e-3

    def grow(self, stage: _Stage) -> Learner:
        frontier, expanded = stage.roots, set()
        while True:
            stage.split_best(frontier, self.gains(stage, frontier))
            selected_splits = [
                self._best_first(stage.trees, root) for root in stage.roots
            ]
            to_expand = [
                node
                for splits in selected_splits
                for node in splits[: self.max_leaves - 2]
                if node not in expanded and self._has_splittable_child(stage, node)
            ]
            if not to_expand:
                break
            expanded.update(to_expand)
            frontier = yield from stage.measure_children(np.array(to_expand))

        prune_mask = np.ones(len(stage.trees.left), bool)
        prune_mask[[node for splits in selected_splits for node in splits]] = False
        stage.trees.left[prune_mask], stage.trees.gain[prune_mask] = LEAF, 0

    def _best_first(self, trees: Trees, root: int) -> list[int]:
        """Return one tree's known splits in best-first order, up to the ``max_leaves`` limit."""
        splits, heap = [], [(-trees.gain[root], root)]
        while len(splits) < self.max_leaves - 1:
            _, node = heapq.heappop(heap)
            if trees.left[node] == LEAF:
                break
            splits.append(node)
            for child in (trees.left[node], trees.left[node] + 1):
                heapq.heappush(heap, (-trees.gain[child], child))
        return splits

    def _has_splittable_child(self, stage: _Stage, node: int) -> bool:
        left = stage.trees.left[node]
        return stage.sums[_ROWS, left : left + 2].max() >= 2 * self.min_leaf_rows
