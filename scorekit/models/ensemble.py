"""Array-backed shallow trees for vectorized batch inference within a task."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields
from functools import cache
from hashlib import sha256

import numpy as np
from numpy.typing import ArrayLike

# Sentinel threshold that routes every row left, used for branches that end before the full depth.
_NO_SPLIT = np.finfo(float).max

# Up to this depth, evaluating every split on every row is faster than per-row traversal.
_MAX_BITWISE_LEVEL = 6


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Binary trees of equal depth, stored as arrays with one row per tree.

    Node ``i`` routes a row to node ``2i + 1`` if its ``feature`` value is at most ``threshold``, and
    to ``2i + 2`` otherwise. ``value`` holds the leaf values at the last level.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @classmethod
    def blank(cls, n_trees: int, depth: int) -> "TreeEnsemble":
        """Create trees with no splits, to be populated by :meth:`set_split` and :meth:`set_leaf`."""
        split_shape = (n_trees, 2**depth - 1)
        return cls(
            np.zeros(split_shape, int),
            np.full(split_shape, _NO_SPLIT),
            np.zeros((n_trees, 2**depth)),
        )

    @classmethod
    def concatenate(cls, ensembles: Sequence["TreeEnsemble"]) -> "TreeEnsemble":
        return cls(
            *(
                np.vstack([getattr(ensemble, f.name) for ensemble in ensembles])
                for f in fields(cls)
            )
        )

    @classmethod
    def from_dict(cls, data: dict[str, list]) -> "TreeEnsemble":
        return cls(*(np.array(data[f.name]) for f in fields(cls)))

    def to_dict(self) -> dict[str, list]:
        return {f.name: getattr(self, f.name).tolist() for f in fields(self)}

    def __len__(self) -> int:
        return len(self.value)

    def splits_digest(self) -> bytes:
        """Return a hash of the split features and thresholds, ignoring leaf values."""
        return sha256(self.feature.tobytes() + self.threshold.tobytes()).digest()

    def first(self, n_trees: int) -> "TreeEnsemble":
        return TreeEnsemble(
            self.feature[:n_trees], self.threshold[:n_trees], self.value[:n_trees]
        )

    def set_split(
        self, tree: int, node: ArrayLike, feature: ArrayLike, threshold: ArrayLike
    ) -> None:
        self.feature[tree, node], self.threshold[tree, node] = feature, threshold

    def set_leaf(self, tree: int, node: int, value: float) -> None:
        n_splits = self.feature.shape[1]
        while node < n_splits:
            node = 2 * node + 1
        self.value[tree, node - n_splits] = value

    def unbinned(self, bin_edges: Sequence[np.ndarray]) -> "TreeEnsemble":
        """Return an ensemble with each bin-index threshold replaced by that bin's upper edge from ``bin_edges``."""
        threshold = self.threshold.copy()
        for feature, upper_edges in enumerate(bin_edges):
            mask = (self.feature == feature) & (self.threshold != _NO_SPLIT)
            threshold[mask] = np.append(upper_edges, _NO_SPLIT)[
                self.threshold[mask].astype(int)
            ]
        return TreeEnsemble(self.feature, threshold, self.value)

    def nodes(self, rows: np.ndarray, level: int | None = None) -> Iterator[np.ndarray]:
        """For each tree, yield every row's node index within ``level`` (the leaf level by default)."""
        level = self.feature.shape[1].bit_length() if level is None else level
        if level <= _MAX_BITWISE_LEVEL:
            get_column = cache(lambda feature: np.ascontiguousarray(rows[:, feature]))
            yield from (
                node_ids.astype(int)
                for node_ids in self.descend(get_column, len(rows), level)
            )
            return
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        for feature, threshold in zip(self.feature, self.threshold):
            node_ids = np.zeros(len(rows), int)
            for _ in range(level):
                node_ids += (
                    node_ids
                    + 1
                    + (
                        values.take(row_offsets + feature.take(node_ids))
                        > threshold.take(node_ids)
                    )
                )
            yield node_ids - (2**level - 1)

    def descend(
        self,
        get_column: Callable[[int], np.ndarray],
        n_rows: int,
        level: int | None = None,
    ) -> Iterator[np.ndarray]:
        """Yield the same indices as :meth:`nodes` in a compact integer dtype, reading features via ``get_column``.

        Each distinct split is evaluated once across all trees. The rows in each node are tracked as a bitset.
        """
        level = self.feature.shape[1].bit_length() if level is None else level
        # Order each level with all left children before the right ones, so its bitsets can be split in place.
        level_nodes, node_order = [0], []
        for _ in range(level):
            node_order += level_nodes
            level_nodes = [
                2 * parent + side for side in (1, 2) for parent in level_nodes
            ]
        split_keys = np.stack([self.feature, self.threshold], axis=2, dtype=float).view(
            complex
        )[:, node_order, 0]
        splits, split_ids = np.unique(split_keys, return_inverse=True)
        right_masks, node_masks = (
            np.empty((n, (n_rows + 7) // 8), np.uint8) for n in (len(splits), 2**level)
        )
        for mask, split in zip(right_masks, splits.tolist()):
            values = get_column(int(split.real))
            is_binned = values.dtype == np.uint8 and split.imag >= 0
            mask[:] = np.packbits(
                values
                > (int(min(split.imag, 255)) if is_binned else np.float64(split.imag))
            )
        for tree_split_ids in split_ids.reshape(split_keys.shape):
            node_masks[0], node_ids = 0xFF, np.zeros(
                n_rows, np.min_scalar_type(2**level - 1)
            )
            for depth in range(level):
                width = 2**depth
                left = node_masks[:width]
                right = node_masks[width : 2 * width]
                right_masks.take(
                    tree_split_ids[width - 1 : 2 * width - 1],
                    axis=0,
                    out=right,
                    mode="wrap",
                )
                right &= left
                node_ids += node_ids
                node_ids += np.unpackbits(np.bitwise_or.reduce(right), count=n_rows)
                if depth + 1 < level:
                    left ^= right
            yield node_ids

    def total(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's leaf values summed over all trees."""
        return sum(
            leaf_values.take(leaf_ids)
            for leaf_values, leaf_ids in zip(self.value, self.nodes(rows))
        )
