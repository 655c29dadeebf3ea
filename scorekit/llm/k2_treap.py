"""A K2-treap (Brisaboa et al., 2016) with top-k search for columns by a weighted sum of selected rows.

The treap is a quadtree over a grid of weighted points. Each cell stores its maximum point and passes the rest
to its four quadrants, so a cell's value is an upper bound for its subtree. It is serialized level by level:
one bit per quadrant, each point relative to its cell, and each value delta-encoded against its parent's.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from io import BytesIO
from itertools import batched

import numpy as np

from scorekit.llm import ragged

# Mask for the row bits of a point's Morton code, which interleaves its row and column bits.
_ROW_BITS = 0x2AAAAAAAAAAAAAAA

# Each search step expands all ranges whose upper bound is at least this fraction of their query's best bound.
_NEAR_BEST_RATIO = 0.7


def _interleave_zero_bits(values: np.ndarray) -> np.ndarray:
    """Insert a zero bit before every bit of each value."""
    table = np.zeros(1, np.int64)
    for bit in range(int(values.max(initial=0)).bit_length()):
        table = np.concatenate([table, table | 1 << 2 * bit])
    return table[values]


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def compress(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> bytes:
    """Build and serialize a treap from one or more distinct points with small positive integer values."""
    height = max(int(max(rows.max(), columns.max())).bit_length(), 1)
    codes = _interleave_zero_bits(rows) << 1 | _interleave_zero_bits(columns)
    order = np.argsort(codes)
    is_present = np.bincount(values) > 0
    codes = codes[order]
    ranks = (np.cumsum(is_present) - 1)[values[order]]

    arrays = [np.array(height), _downcast_integers(np.flatnonzero(is_present))]
    parent_cells = np.zeros(1, np.int64)
    parent_ranks = ranks.max(keepdims=True)
    for shift in range(2 * height, -1, -2):
        starts = np.flatnonzero(ragged.run_starts(codes >> shift))
        max_indices = (
            np.maximum.reduceat(ranks << 32 | np.arange(len(codes)), starts)
            & 0xFFFFFFFF
        )
        cells = codes[starts] >> shift
        parents = np.searchsorted(parent_cells, cells >> 2)
        quadrants = np.zeros(4 * len(parent_cells), bool)
        quadrants[parents << 2 | cells & 3] = True
        relative_codes = codes[max_indices] - (cells << shift)
        rank_deltas = parent_ranks[parents] - ranks[max_indices]
        arrays += [
            np.packbits(quadrants),
            _downcast_integers(relative_codes),
            _downcast_integers(rank_deltas),
        ]
        parent_cells = cells
        parent_ranks = ranks[max_indices]
        codes = np.delete(codes, max_indices)
        ranks = np.delete(ranks, max_indices)
        if not len(codes):
            break
    buffer = BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


class TopKHits:
    """Tracks each query's top ``k`` positive scores, breaking ties by the smaller id.

    A hit must outrank its query's floor: a (score, id) threshold known to have ``k`` hits ranked at or above it.
    """

    def __init__(self, k: int, floor_scores: np.ndarray, floor_ids: np.ndarray):
        self._k = k
        self._floor_scores = floor_scores.copy()
        self._floor_ids = floor_ids.copy()
        self.queries, self.scores, self.ids = np.zeros((3, 0), np.int64)

    def admits(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        thresholds = self._floor_scores[queries]
        return (scores > thresholds) | (scores == thresholds) & (scores > 0) & (
            ids < self._floor_ids[queries]
        )

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        new_hits = np.stack([queries, scores, ids])[
            :, self.admits(queries, scores, ids)
        ]
        if not new_hits.size:
            return
        hits = np.hstack([np.stack([self.queries, self.scores, self.ids]), new_hits])
        hits = hits[:, np.lexsort([hits[2], -hits[1], hits[0]])]
        ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
        self.queries, self.scores, self.ids = hits[:, ranks < self._k]
        full_queries, kth_scores, kth_ids = hits[:, ranks == self._k - 1]
        self._floor_scores[full_queries], self._floor_ids[full_queries] = (
            kth_scores,
            kth_ids,
        )


@dataclass(frozen=True)
class _Ranges:
    """Ranges of ``2 ** bits`` columns from ``start``, each with an upper ``bound`` on its scores for ``query``.

    A range has ``n_paths`` paths, stored contiguously. Each path is a query ``term`` and its current ``node``.
    """

    query: np.ndarray
    start: np.ndarray
    bits: np.ndarray
    bound: np.ndarray
    n_paths: np.ndarray
    term: np.ndarray
    node: np.ndarray

    @classmethod
    def concatenate(cls, parts: Sequence["_Ranges"]) -> "_Ranges":
        return cls(
            *(
                np.concatenate([getattr(part, field.name) for part in parts])
                for field in fields(cls)
            )
        )

    def where(self, mask: np.ndarray) -> "_Ranges":
        path_mask = np.repeat(mask, self.n_paths)
        range_fields = (
            values[mask]
            for values in (self.query, self.start, self.bits, self.bound, self.n_paths)
        )
        return _Ranges(*range_fields, self.term[path_mask], self.node[path_mask])


class K2Treap:
    """A searchable treap deserialized from :func:`compress` output. Nodes are numbered in level order from the root."""

    def __init__(self, serialized: bytes):
        height, distinct_values, *levels = np.load(BytesIO(serialized)).values()
        self._height = int(height)
        cells = np.zeros(1, np.int64)
        ranks = np.array([len(distinct_values) - 1])
        codes = []
        values = []
        child_slots = []
        first_parent = -1
        for level, (quadrants, relative_codes, rank_deltas) in enumerate(
            batched(levels, 3)
        ):
            occupied = np.flatnonzero(np.unpackbits(quadrants))
            child_slots.append(4 * first_parent + occupied)
            first_parent += len(cells)
            cells = cells[occupied >> 2] << 2 | occupied & 3
            ranks = ranks[occupied >> 2] - rank_deltas
            codes.append(
                cells << 2 * (self._height - level) | relative_codes.astype(np.int64)
            )
            values.append(distinct_values[ranks])
        self._codes = np.concatenate(codes)
        self._values = np.concatenate(values)
        self._children = np.zeros(4 * len(self._codes), np.int32)
        self._children[np.concatenate(child_slots)[1:]] = np.arange(1, len(self._codes))

    def search(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        ids: np.ndarray,
        hits: TopKHits,
    ) -> int:
        """Update ``hits`` with every column that could rank in the top k, and return the number of ranges expanded.

        Term ``i`` adds ``weights[i]`` times the values of row ``rows[i]`` to the scores of ``queries[i]``.
        Both ``queries`` and the columns' ``ids`` must be sorted ascending. A query's rows are traversed
        together in best-first order, and a range is pruned once its upper bound cannot reach the top k.
        """
        if not len(queries):
            return 0
        query_ids, n_paths = np.unique(queries, return_counts=True)
        bounds = ragged.sums(weights, ragged.lengths_to_offsets(n_paths)) * int(
            self._values[0]
        )
        full_range = np.zeros_like(query_ids), np.full_like(query_ids, self._height)
        terms = np.arange(len(rows), dtype=np.int32)
        ranges = _Ranges(query_ids, *full_range, bounds, n_paths, terms, 0 * terms)
        row_codes = _interleave_zero_bits(rows) << 1
        n_expanded = 0
        while True:
            first_ids = ids.take(ranges.start, mode="clip")
            is_exact = ranges.bits == 0
            hits.offer(
                ranges.query[is_exact], ranges.bound[is_exact], first_ids[is_exact]
            )
            is_active = ~is_exact & hits.admits(ranges.query, ranges.bound, first_ids)
            if not is_active.any():
                return n_expanded
            best_bounds = np.zeros(query_ids[-1] + 1, np.int64)
            np.maximum.at(best_bounds, ranges.query[is_active], ranges.bound[is_active])
            should_expand = is_active & (
                ranges.bound >= _NEAR_BEST_RATIO * best_bounds[ranges.query]
            )
            n_expanded += int(should_expand.sum())
            halves = self._halves(ranges.where(should_expand), row_codes, weights)
            ranges = _Ranges.concatenate(
                [ranges.where(is_active & ~should_expand), *halves]
            )

    def _halves(
        self, ranges: _Ranges, row_codes: np.ndarray, weights: np.ndarray
    ) -> list[_Ranges]:
        """Split ranges into their left and right halves.

        Each path descends into the quadrant that its row crosses. If its node's own point lies in that row, a
        second path tracks that point. That path uses the node's index plus the node count, and has no children.
        """
        n_nodes, bits = len(self._codes), ranges.bits - 1
        shifts = np.repeat(2 * bits, ranges.n_paths)
        rows = row_codes.take(ranges.term)
        codes = self._codes.take(ranges.node, mode="wrap")
        row_matches = np.flatnonzero(codes & _ROW_BITS == rows)
        sides = codes[row_matches] >> shifts[row_matches] & 1
        child_slots = 4 * ranges.node + (rows >> shifts & 2)
        next_offsets = 2 * ragged.lengths_to_offsets(ranges.n_paths)
        halves = []
        for side in (0, 1):
            next_nodes = np.zeros((len(rows), 2), np.int32)
            side_matches = row_matches[sides == side]
            next_nodes[:, 0] = self._children.take(child_slots + side, mode="clip")
            next_nodes[side_matches, 1] = ranges.node[side_matches] % n_nodes + n_nodes
            occupied = np.flatnonzero(next_nodes.ravel() != 0)
            terms = ranges.term.take(occupied >> 1)
            nodes = next_nodes.take(occupied)
            offsets = np.searchsorted(occupied, next_offsets)
            bounds = ragged.sums(
                weights.take(terms) * self._values.take(nodes, mode="wrap"), offsets
            )
            starts = ranges.start + (side << bits)
            halves.append(
                _Ranges(
                    ranges.query, starts, bits, bounds, np.diff(offsets), terms, nodes
                )
            )
        return halves
