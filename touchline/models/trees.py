"""Binary trees stored as flat arrays, which are cheap to serialise and send to tasks."""

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

import numpy as np

LEAF = -1


@dataclass
class Trees:
    """A collection of trees, with one entry per node in every array. Root nodes come first.

    A row goes to node ``left`` if its ``feature`` value is at most the threshold ``cut``, otherwise to ``left + 1``.
    ``gain`` is the node's split gain, and ``value`` is its prediction as a leaf.
    """

    root: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def of_leaves(cls, root: np.ndarray) -> "Trees":
        """Create one leaf node per entry of ``root``, assigned to that root."""
        count = len(root)
        feature = np.zeros(count, np.int32)
        left = np.full(count, LEAF, np.int32)
        return cls(
            root.astype(np.int32),
            feature,
            np.zeros(count),
            left,
            np.zeros(count),
            np.zeros(count),
        )

    @classmethod
    def concatenate(cls, parts: Sequence["Trees"]) -> "Trees":
        """Concatenate the nodes of all parts into new arrays, without adjusting the ``left`` indices."""
        return cls(
            *(
                np.concatenate([getattr(part, field.name) for part in parts])
                for field in fields(cls)
            )
        )

    def split(
        self,
        nodes: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        gain: np.ndarray,
    ) -> None:
        """Split each of ``nodes`` into two new leaves, appended in the order of their parents."""
        self.feature[nodes], self.cut[nodes], self.gain[nodes] = (
            feature,
            threshold,
            gain,
        )
        self.left[nodes] = len(self.left) + 2 * np.arange(len(nodes))
        expanded = Trees.concatenate(
            [self, Trees.of_leaves(np.repeat(self.root[nodes], 2))]
        )
        vars(self).update(vars(expanded))

    def only(self, root: int) -> "Trees":
        """Extract the tree with the given root."""
        in_tree = self.root == root
        tree = Trees(*(getattr(self, field.name)[in_tree] for field in fields(self)))
        tree.left = np.where(tree.left == LEAF, LEAF, np.cumsum(in_tree)[tree.left] - 1)
        tree.root[:] = 0
        return tree

    def for_scoring(self) -> "Trees":
        """Return the trees with gains and internal node values zeroed, since prediction does not use them."""
        return replace(
            self,
            gain=np.zeros(len(self.left), np.int8),
            value=np.where(self.left == LEAF, self.value, 0),
        )

    def leftmost_splits(self) -> list[int]:
        """Return the split nodes on the first tree's leftmost path. In a symmetric tree, each represents its level."""
        nodes, node = [], 0
        while self.left[node] != LEAF:
            nodes.append(node)
            node = self.left[node]
        return nodes

    def descend(
        self,
        points: np.ndarray,
        start: np.ndarray | int = 0,
        row_idx: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the leaf each point reaches from its ``start`` node. ``row_idx`` selects points, allowing repeats."""
        row_idx = np.arange(len(points)) if row_idx is None else row_idx
        values = points.ravel()
        row_offsets = row_idx * points.shape[1]
        node = np.full(len(row_idx), start, np.intp)
        active = np.flatnonzero(self.left[node] != LEAF)
        while len(active):
            current = node[active]
            node[active] = current = self.left[current] + (
                values[row_offsets[active] + self.feature[current]] > self.cut[current]
            )
            active = active[self.left[current] != LEAF]
        return node
