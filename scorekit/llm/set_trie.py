"""Trie-based set similarity join that clusters the similar sets within one block."""

from fractions import Fraction
from itertools import pairwise

import numpy as np

from scorekit.llm import ragged

_ALL_BITS = 2**64 - 1


class SetTrie:
    """A path-compressed trie over sets of globally ordered tokens, most frequent tokens first.

    Tokens unique to one set cannot overlap, so they only contribute to that set's size. Shared tokens
    form the columns of a bit matrix. With the rows sorted, each node is a range of rows, and
    its edge is the range of columns on which they agree.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        _, token_ids, frequency = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = frequency > 1
        self._n_columns = int(is_shared.sum())
        shared_mask = is_shared[token_ids]
        rows = ragged.segment_ids(offsets)[shared_mask]
        columns = (self._n_columns - np.cumsum(is_shared))[token_ids[shared_mask]]
        bits = np.zeros((len(offsets) - 1, self._n_columns // 64 + 1), np.uint64)
        bit_masks = np.uint64(1 << 63) >> (columns & 63).view(np.uint64)
        np.add.at(bits.reshape(-1), rows * bits.shape[1] + (columns >> 6), bit_masks)

        paths = [int.from_bytes(row.astype(">u8").tobytes()) for row in bits]
        self._order = sorted(range(len(paths)), key=paths.__getitem__)
        self._bits = bits[self._order]
        self._sizes = np.diff(offsets)[self._order]
        self._path_lengths = _popcount(self._bits)
        # The first column in which each row differs from the next.
        split_columns = [
            64 * bits.shape[1] - (paths[a] ^ paths[b]).bit_length()
            for a, b in pairwise(self._order)
        ]
        self._forks = np.minimum(np.array(split_columns, np.int64), self._n_columns)

    def link(self, labels: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return each set's smallest label reachable via equal labels or Jaccard similarity >= ``threshold``.

        All sets traverse the trie together as probes. Overlap with an edge is computed once and shared
        by every set in its subtree. A probe is pruned when too few tokens remain on either side to reach
        the threshold, or when it is already connected to the entire subtree.
        """
        labels = labels[self._order]
        n_sets = len(labels)
        stack = [
            (
                0,
                n_sets,
                0,
                0,
                np.arange(n_sets),
                np.zeros(n_sets, np.int64),
                self._path_lengths,
            )
        ]
        while stack:
            low, high, column, depth, probes, overlap, remaining = stack.pop()
            active = probes < high - 1
            if (labels[low:high] == labels[low]).all():
                active &= labels[probes] != labels[low]
            if not active.any():
                continue
            probes = probes[active]
            overlap = overlap[active]
            remaining = remaining[active]

            split_row, split_column = self._fork(low, high)
            edge_bits = self._between(low, column, split_column)
            probe_bits = self._between(probes, column, split_column)
            overlap = overlap + _popcount(probe_bits & edge_bits)
            remaining = remaining - _popcount(probe_bits)
            depth += _popcount(edge_bits)

            max_overlap = overlap + np.minimum(
                remaining, self._path_lengths[low:high].max() - depth
            )
            min_union = self._sizes[probes] + self._sizes[low:high].min() - max_overlap
            viable = (
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            )
            if not viable.any():
                continue
            if high - low == 1:
                matched_labels = np.append(labels[probes[viable]], labels[low])
                labels[np.isin(labels, matched_labels, kind="sort")] = (
                    matched_labels.min()
                )
            else:
                state = (
                    split_column,
                    depth,
                    probes[viable],
                    overlap[viable],
                    remaining[viable],
                )
                stack += [(low, split_row, *state), (split_row, high, *state)]
        return labels[np.argsort(self._order)]

    def _fork(self, low: int, high: int) -> tuple[int, int]:
        """Return the row at which a node's second child starts and the column at which the node's edge ends."""
        split_columns = self._forks[low : high - 1]
        column = int(split_columns.min(initial=self._n_columns))
        return (
            (low + high) // 2
            if column == self._n_columns
            else low + 1 + int(split_columns.argmin())
        ), column

    def _between(self, rows: int | np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return the bits of ``rows`` in the column range ``[start, stop)``."""
        bits = self._bits[rows, start // 64 : stop // 64 + 1].copy()
        bits[..., 0] &= np.uint64(_ALL_BITS >> start % 64)
        bits[..., -1] &= np.uint64(_ALL_BITS ^ _ALL_BITS >> stop % 64)
        return bits


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=-1, dtype=np.int64)
