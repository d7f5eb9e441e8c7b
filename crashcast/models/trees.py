"""Representation of fitted boosted trees for serialization and scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from crashcast.errors import ModelError
from crashcast.functions.vectors import apply_in_tiles
from crashcast.models.network import softmax
from crashcast.schema import SEVERITIES

_NODE_FIELDS = ("feature", "threshold", "low", "high", "gain", "leaf")
# Approximate number of decision paths (one per row and tree) traversed at a time.
_PATHS_PER_BLOCK = 12_000


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Tree ensemble stored as flat node arrays for vectorized traversal across rows and trees.

    Attributes:
        roots, labels: each tree's root node index and the zero-based class whose score it contributes to.
        feature, threshold: the split condition. A row goes to the first child if the feature is below the threshold.
        children: two child indices per node. Leaves point to themselves.
        value: a leaf's contribution to the score; NaN for split nodes.
        gain: a split's loss reduction; NaN for nodes that do not split the data.
    """

    roots: np.ndarray
    labels: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    n_classes: int = len(SEVERITIES)

    @classmethod
    def checked(cls, trees: Sequence[Mapping], n_features: int) -> "TreeEnsemble":
        """Validate serialized trees and build an ensemble. Each tree has a ``severity`` and ``nodes``, root first."""
        if not trees:
            raise ModelError("it has no trees")
        if not all(
            tree and tree["severity"] in SEVERITIES and tree["nodes"] for tree in trees
        ):
            raise ModelError("a tree has no nodes or an unknown severity")
        sizes = np.array([len(tree["nodes"]) for tree in trees])
        roots = sizes.cumsum() - sizes
        nodes = [
            [(node or {}).get(name) for name in _NODE_FIELDS]
            for tree in trees
            for node in tree["nodes"]
        ]
        feature, threshold, *child_offsets, gain, value = np.array(nodes, float).T
        child_offsets = np.column_stack(child_offsets)
        is_split = np.isnan(value)

        in_bounds = (
            (child_offsets > 0) & (child_offsets < sizes.repeat(sizes)[:, None])
        ).all(1)
        is_valid_split = (
            in_bounds
            & (feature >= 0)
            & (feature < n_features)
            & np.isfinite(threshold + gain)
        )
        if not np.where(is_split, is_valid_split, np.isfinite(value)).all():
            raise ModelError(
                "a tree node is incomplete, or points at its root, outside its tree or at no feature"
            )
        children = np.arange(len(nodes))[:, None].repeat(2, 1)
        children[is_split] = (child_offsets + roots.repeat(sizes)[:, None])[is_split]
        if len(np.unique(children[is_split])) < children[is_split].size:
            raise ModelError("a tree node has two parents")
        labels = np.array([SEVERITIES.index(tree["severity"]) for tree in trees])
        feature = np.where(is_split, feature, 0).astype(int)
        gain = np.where(is_split, gain, np.nan)
        return cls(
            roots, labels, feature, threshold.copy(), children, value.copy(), gain
        )

    @cached_property
    def depth(self) -> int:
        """The maximum number of splits on any root-to-leaf path."""
        depth, level = 0, self.roots
        while len(level := self.children[level[np.isnan(self.value[level])]].ravel()):
            depth += 1
        return depth

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values for each row and class."""
        leaf_values = apply_in_tiles(
            self._leaves, inputs, _PATHS_PER_BLOCK // len(self.roots)
        )
        return np.column_stack(
            [
                leaf_values[:, self.labels == label].sum(1)
                for label in range(self.n_classes)
            ]
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row."""
        return softmax(self.scores(inputs))

    def split_counts(self, n_features: int) -> np.ndarray:
        """Count the nodes that split on each feature."""
        return np.bincount(self.feature[~np.isnan(self.gain)], minlength=n_features)

    def importances(self, n_features: int) -> np.ndarray:
        """Return each feature's mean gain per split, normalized by the sum over all features."""
        gains = np.bincount(self.feature, np.nan_to_num(self.gain), n_features)
        mean_gains = gains / np.maximum(self.split_counts(n_features), 1)
        return mean_gains / (mean_gains.sum() or 1)

    def _leaves(self, inputs: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(0, inputs.size, inputs.shape[1])[:, None]
        node = np.tile(self.roots, (len(inputs), 1))
        # All indices are in bounds, and mode="clip" is several times faster than the default.
        for _ in range(self.depth):
            values = inputs.take(
                row_offsets + self.feature.take(node, mode="clip"), mode="clip"
            )
            node = self.children.take(
                2 * node + (values >= self.threshold.take(node, mode="clip")),
                mode="clip",
            )
        return self.value.take(node, mode="clip")
