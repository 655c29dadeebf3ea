"""A random forest for datasets where unpruned trees have too many nodes to store as individual objects.

The top levels are built by scans that aggregate class counts. Once a node's rows fit in a single task, they are
shuffled to that task, which builds the subtree locally. Trees are stored as flat arrays, at 13 bytes per node.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil, exp, factorial, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scorekit.functions.sql import quote_identifier
from scorekit.models.cuts import sampled_features, to_bins
from scorekit.models.training import TrainingSet
from scorekit.operators.sampling import balanced_class_weights
from scorekit.runtime.matrices import (
    apply_batch_udf,
    iter_batch_arrays,
    map_partitions,
    serialize_array,
    aggregate_arrays,
)
from scorekit.runtime.workspace import ScratchTable

# Maximum tree depth, matching MLlib's limit.
MAX_DEPTH = 30

# As in MLlib, candidate splits are bin edges estimated from a sample of the rows.
_N_BINS = 32
_BINNING_SAMPLE_ROWS = 10_000
# Maximum bootstrap sample count of a node whose subtree is built in a single task.
_BRANCH_SAMPLE_SIZE = 200_000
_BRANCHES_PER_TASK = 2
_NODES_PER_ROW = 50_000
_LEAF = -1
_POISSON_CDF = np.cumsum([exp(-1) / factorial(n) for n in range(12)])


class Nodes(NamedTuple):
    """Tree nodes stored as parallel arrays.

    A row goes to node ``left`` if its bin for ``feature`` is at most ``last_left_bin``, otherwise to ``left + 1``.
    A leaf has no feature, and its ``probability`` is the weighted fraction of label 1.
    """

    feature: np.ndarray
    last_left_bin: np.ndarray
    left: np.ndarray
    probability: np.ndarray

    @classmethod
    def leaves(cls, probability: Sequence[float]) -> "Nodes":
        n = len(probability)
        return cls(
            np.full(n, _LEAF, np.int32),
            np.zeros(n, np.uint8),
            np.zeros(n, np.int32),
            np.float32(probability),
        )

    @classmethod
    def concatenate(cls, parts: Sequence[Sequence[np.ndarray]]) -> "Nodes":
        return cls(*map(np.concatenate, zip(*parts)))

    def step(
        self, node_ids: np.ndarray, bins: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Return the child node for each row in ``row_idx``, given its current internal node in ``node_ids``."""
        split_bins = bins.take(row_idx * bins.shape[1] + self.feature.take(node_ids))
        return self.left.take(node_ids) + (
            split_bins > self.last_left_bin.take(node_ids)
        )

    def reached(self, root: int, bins: np.ndarray) -> np.ndarray:
        """Traverse the tree from ``root`` and return each row's leaf index."""
        node_ids = np.full(len(bins), root)
        row_idx = np.arange(len(bins))
        while len(row_idx := row_idx[self.feature.take(node_ids[row_idx]) != _LEAF]):
            node_ids[row_idx] = self.step(node_ids[row_idx], bins, row_idx)
        return node_ids


_NODE_SCHEMA = "first_node long, " + ", ".join(
    f"{name} binary" for name in Nodes._fields
)


@dataclass(frozen=True, eq=False)
class DeepForest:
    """A fitted forest. The first ``n_trees`` nodes are the roots; ``cuts`` holds each feature's upper bin edges."""

    feature_names: Sequence[str]
    cuts: Sequence[Sequence[float]]
    n_trees: int
    nodes: Nodes

    def with_probability(self, features_df: DataFrame) -> DataFrame:
        return features_df.withColumn(
            "probability", apply_batch_udf(self._vote, "double", "features")
        )

    def _vote(self, features: np.ndarray) -> np.ndarray:
        bins = to_bins(self.cuts, features)
        tree_probs = (
            self.nodes.probability.take(self.nodes.reached(root, bins))
            for root in range(self.n_trees)
        )
        return sum(tree_probs, np.zeros(len(bins))) / self.n_trees

    def save_nodes(self, path: str) -> None:
        offsets = range(0, len(self.nodes.left), _NODES_PER_ROW)
        chunks = (
            _serialize_nodes(i, [arr[i : i + _NODES_PER_ROW] for arr in self.nodes])
            for i in offsets
        )
        SparkSession.active().createDataFrame(pa.concat_tables(chunks)).write.parquet(
            path
        )

    @staticmethod
    def load_nodes(path: str) -> Nodes:
        nodes_df = SparkSession.active().read.schema(_NODE_SCHEMA).parquet(path)
        return Nodes.concatenate(list(_collect_nodes(nodes_df).values()))


def _serialize_nodes(start: int, nodes: Sequence[np.ndarray]) -> pa.Table:
    return pa.table(
        {"first_node": [start]}
        | {name: [serialize_array(arr)] for name, arr in zip(Nodes._fields, nodes)}
    )


def _collect_nodes(df: DataFrame) -> dict[int, Nodes]:
    chunks = {
        start: Nodes(*arrays)
        for start, *arrays in iter_batch_arrays(df.toArrow().to_batches())
    }
    return {start: chunks[start] for start in sorted(chunks)}


def train_deep_forest(
    examples: TrainingSet, counts: tuple[int, int], n_trees: int, seed: int
) -> DeepForest:
    """Fit unpruned Gini trees on all rows. ``counts`` holds the row counts for labels 0 and 1.

    Bootstrap weights derive from key hashes and all counts are integers, so the model is independent of partitioning.
    """
    key_hash = f"xxhash64({quote_identifier(examples.key)})"
    source_df = examples.rows.selectExpr(
        "features", key_hash, quote_identifier(examples.label)
    )
    bin_edges = list(
        map(
            _compute_bin_edges,
            sampled_features(source_df, sum(counts), _BINNING_SAMPLE_ROWS).T,
        )
    )
    builder = _TreeBuilder(
        n_trees, len(bin_edges), seed % 2**64, np.array(balanced_class_weights(counts))
    )

    def bin_batches(batches: Iterator[list]) -> Iterator[tuple]:
        return (
            (row_hash, to_bins(bin_edges, x), labels.astype(np.uint8))
            for x, row_hash, labels in batches
        )

    binned_table = ScratchTable(
        map_partitions(
            source_df, bin_batches, "row_hash binary, bins binary, label binary"
        )
    )
    try:
        top_nodes, depths = builder.grow_top(binned_table.rows)
        schema = "first_node long, bins binary, label binary, draws binary"
        subtrees_df = (
            map_partitions(
                binned_table.rows,
                partial(builder.deal, top_nodes, np.array(list(depths))),
                schema,
            )
            .repartition(
                ceil(
                    n_trees * sum(counts) / (_BRANCH_SAMPLE_SIZE * _BRANCHES_PER_TASK)
                ),
                "first_node",
            )
            .groupBy("first_node")
            .applyInArrow(
                lambda group: builder.grow_branch(depths, group), _NODE_SCHEMA
            )
        )
        nodes = _attach_subtrees(top_nodes, _collect_nodes(subtrees_df))
    finally:
        binned_table.drop()
    return DeepForest(
        examples.feature_names, [edges.tolist() for edges in bin_edges], n_trees, nodes
    )


def _compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Return upper edges for all but the last bin: distinct values for low-cardinality features, else quantiles."""
    values, counts = np.unique(sample, return_counts=True)
    if len(values) > _N_BINS:
        # Cap the counts so that a dominant value takes only one bin, leaving the rest for other values.
        cdf = np.minimum(counts, (len(sample) - counts.max()) / (_N_BINS - 1)).cumsum()
        values = np.union1d(
            values[cdf.searchsorted(cdf[-1] * np.arange(1, _N_BINS) / _N_BINS)],
            values[-1:],
        )
    return values[:-1]


def _attach_subtrees(top_nodes: Nodes, subtrees: dict[int, Nodes]) -> Nodes:
    """Merge the subtrees into ``top_nodes``, replacing each originating leaf with its subtree's root."""
    parts, n_nodes = [top_nodes], len(top_nodes.left)
    for leaf, subtree in subtrees.items():
        subtree.left[subtree.feature != _LEAF] += n_nodes - 1
        for target, source in zip(top_nodes, subtree):
            target[leaf] = source[0]
        parts.append([source[1:] for source in subtree])
        n_nodes += len(subtree.left) - 1
    return Nodes.concatenate(parts)


@dataclass(frozen=True)
class _TreeBuilder:
    n_trees: int
    n_features: int
    seed: int
    class_weights: np.ndarray

    def grow_top(self, binned_df: DataFrame) -> tuple[Nodes, dict[int, int]]:
        """Grow the trees until nodes fit in one task. Return the nodes and the depth of each impure leaf that fits."""
        nodes = Nodes.leaves([0.5] * self.n_trees)
        frontier = np.arange(self.n_trees)
        depths = {}
        rng = np.random.default_rng(self.seed)
        for depth in range(1, MAX_DEPTH + 1):
            candidates = self._candidates(rng, len(frontier))
            counts = aggregate_arrays(
                binned_df, partial(self._count_top, nodes, frontier, candidates)
            )
            nodes, impure, sizes = self._split(nodes, frontier, candidates, counts)
            depths |= dict.fromkeys(
                impure[sizes <= _BRANCH_SAMPLE_SIZE].tolist(), depth
            )
            if not len(frontier := impure[sizes > _BRANCH_SAMPLE_SIZE]):
                break
        return nodes, depths

    def _count_top(
        self,
        nodes: Nodes,
        frontier: np.ndarray,
        candidates: np.ndarray,
        *batch: np.ndarray,
    ) -> np.ndarray:
        samples = self._drawn_rows(nodes, frontier, *batch)
        return sum(
            _class_counts(candidates, np.searchsorted(frontier, node_ids), *cols)
            for node_ids, *cols in samples
        )

    def deal(
        self, top_nodes: Nodes, leaves: np.ndarray, batches: Iterator[list]
    ) -> Iterator[tuple]:
        """Group each batch's sampled rows by leaf, keeping only rows that reach one of ``leaves``."""
        for batch in batches:
            for node_ids, *cols in self._drawn_rows(top_nodes, leaves, *batch):
                order = np.argsort(node_ids)
                leaf_ids, offsets = np.unique(node_ids[order], return_index=True)
                for leaf, row_idx in zip(
                    leaf_ids.tolist(), np.split(order, offsets[1:])
                ):
                    yield leaf, *(col[row_idx] for col in cols)

    def _drawn_rows(
        self,
        nodes: Nodes,
        leaves: np.ndarray,
        row_hash: np.ndarray,
        bins: np.ndarray,
        labels: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield each tree's leaf indices, bins, labels and bootstrap weights for sampled rows that reach ``leaves``."""
        for tree, salt in enumerate(
            np.random.SeedSequence(self.seed).generate_state(self.n_trees, np.uint64)
        ):
            weights = _poisson_sample_counts(row_hash.view(np.uint64) ^ salt)
            in_bag_idx = np.flatnonzero(weights)
            node_ids = nodes.reached(tree, bins.take(in_bag_idx, axis=0))
            row_idx = in_bag_idx[mask := np.isin(node_ids, leaves)]
            yield node_ids[mask], bins.take(row_idx, axis=0), labels[row_idx], weights[
                row_idx
            ]

    def grow_branch(self, depths: dict[int, int], group: pa.Table) -> pa.Table:
        """Build the subtree rooted at one leaf from :meth:`grow_top`, level by level."""
        (leaf, *_), *cols = zip(*iter_batch_arrays(group.to_batches()))
        bins, labels, weights = map(np.concatenate, cols)
        nodes, frontier, node_ids = (
            Nodes.leaves([0.5]),
            np.zeros(1, int),
            np.zeros(len(bins), int),
        )
        rng = np.random.default_rng((self.seed, leaf))
        for _ in range(depths[leaf], MAX_DEPTH):
            candidates = self._candidates(rng, len(frontier))
            counts = _class_counts(
                candidates, np.searchsorted(frontier, node_ids), bins, labels, weights
            )
            nodes, frontier, _ = self._split(nodes, frontier, candidates, counts)
            if not len(frontier):
                break
            row_idx = np.flatnonzero(nodes.feature.take(node_ids) != _LEAF)
            node_ids[row_idx] = nodes.step(node_ids[row_idx], bins, row_idx)
            row_idx = np.flatnonzero(np.isin(node_ids, frontier))
            node_ids, bins, labels, weights = (
                col.take(row_idx, axis=0) for col in (node_ids, bins, labels, weights)
            )
        return _serialize_nodes(leaf, nodes)

    def _candidates(self, rng: np.random.Generator, n_nodes: int) -> np.ndarray:
        """Sample the candidate split features for each node."""
        return rng.random((n_nodes, self.n_features)).argsort(axis=1)[
            :, : ceil(sqrt(self.n_features))
        ]

    def _split(
        self,
        nodes: Nodes,
        leaves: np.ndarray,
        candidates: np.ndarray,
        counts: np.ndarray,
    ) -> tuple[Nodes, np.ndarray, np.ndarray]:
        """Split the ``leaves`` with positive gain. Return the nodes, the impure children and their sample counts."""
        left = counts.cumsum(axis=3).reshape(2, len(leaves), -1)
        total = left[:, :, -1:]
        right = total - left
        weighted_sum = partial(np.tensordot, self.class_weights, axes=1)
        # Decrease in weighted Gini impurity, up to a factor that is constant across a node's splits.
        gain = (left[0] * right[1] - left[1] * right[0]) ** 2 / np.maximum(
            weighted_sum(left) * weighted_sum(right), 1e-12
        )
        split_idx = np.flatnonzero(gain.max(axis=1) > 0)
        best = gain.argmax(axis=1)[split_idx]
        parents = leaves[split_idx]
        n_nodes = len(nodes.left)
        nodes.probability[leaves] = self._probability(total[:, :, 0])
        nodes.feature[parents], nodes.last_left_bin[parents] = (
            candidates[split_idx, best // _N_BINS],
            best % _N_BINS,
        )
        nodes.left[parents] = n_nodes + 2 * np.arange(len(split_idx))
        child_counts = np.stack(
            [left[:, split_idx, best], right[:, split_idx, best]], axis=2
        ).reshape(2, -1)
        impure = np.flatnonzero(child_counts.all(axis=0))
        updated_nodes = Nodes.concatenate(
            [nodes, Nodes.leaves(self._probability(child_counts))]
        )
        return updated_nodes, n_nodes + impure, child_counts.sum(axis=0)[impure]

    def _probability(self, counts: np.ndarray) -> np.ndarray:
        neg, pos = counts * self.class_weights[:, None]
        return np.divide(
            pos, neg + pos, out=np.full(len(pos), 0.5), where=neg + pos > 0
        )


def _class_counts(
    candidates: np.ndarray,
    node_pos: np.ndarray,
    bins: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Build a histogram of bootstrap weights by label, node, candidate feature and bin.

    ``node_pos`` is the position of each row's node along the first axis of ``candidates``.
    """
    width = candidates.shape[1]
    idx = ((labels.astype(int) * len(candidates) + node_pos) * width * _N_BINS)[
        :, None
    ] + np.arange(width) * _N_BINS
    idx += bins.take(
        candidates.take(node_pos, axis=0)
        + (np.arange(len(bins)) * bins.shape[1])[:, None]
    )
    counts = np.bincount(
        idx.ravel(), weights.repeat(width), 2 * candidates.size * _N_BINS
    )
    return counts.reshape(2, *candidates.shape, _N_BINS).astype(float, copy=False)


def _poisson_sample_counts(hashes: np.ndarray) -> np.ndarray:
    """Map row hashes to Poisson(1) bootstrap counts, after SplitMix64-style bit mixing."""
    for shift, multiplier in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        hashes = (hashes ^ hashes >> shift) * np.uint64(multiplier)
    return np.searchsorted(_POISSON_CDF, hashes / 2.0**64).astype(np.uint8)
