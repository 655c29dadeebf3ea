"""In-memory components of the vector index: balanced centroids and a proximity graph for searching them."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from scorekit.llm import ragged

_ROWS_PER_BATCH = 512
_KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class SphericalProjection:
    """Projects vectors onto the unit sphere, reducing maximum inner product search to nearest-neighbour search.

    Indexed vectors are divided by the maximum norm, ``radius``, and padded to unit length with an extra
    coordinate. That coordinate is 0 for queries (Neyshabur and Srebro, 2015).
    """

    dimensions: int
    radius: float

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to a float64 matrix, zero-padding or truncating each row to the index dimensions.

        Truncation is safe because the extra components would only be multiplied by zero.
        """
        values, offsets = ragged.from_lists(column)
        lengths = np.diff(offsets)
        matrix = np.zeros((len(lengths), lengths.max(initial=self.dimensions)))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
        return matrix[:, : self.dimensions]

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coordinate]).astype(np.float32)

    def query(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([_l2_normalize(vectors), np.zeros(len(vectors))]).astype(
            np.float32
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _similarity_to_distance(similarity: np.ndarray) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors, clamped above 0 for safe division."""
    return np.sqrt(np.maximum(2 - 2 * similarity, 1e-12))


def _blocks(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)


def nearest_centroids(
    points: np.ndarray,
    centroids: np.ndarray,
    count: int,
    penalty: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``count`` nearest centroids, nearest first."""
    count = min(count, len(centroids))
    indices = []
    distances = []
    for batch in _blocks(points):
        similarity = batch @ centroids.T - penalty
        top_k = np.argpartition(-similarity, count - 1, axis=1)[:, :count]
        top_k = np.take_along_axis(
            top_k, np.argsort(-np.take_along_axis(similarity, top_k, 1), axis=1), 1
        )
        indices.append(top_k)
        distances.append(
            _similarity_to_distance(np.take_along_axis(similarity, top_k, 1))
        )
    return np.concatenate(indices), np.concatenate(distances)


def boundary_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int, ratio: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the result of :func:`nearest_centroids` plus a mask of the centroids each point is assigned to.

    A point is assigned to centroids within ``ratio`` times its nearest distance. A centroid is skipped if it is
    closer to an already assigned centroid than to the point, since a query that probes one of the two posting
    lists will also probe the other.
    """
    indices, distances = nearest_centroids(points, centroids, count)
    is_assigned = distances <= ratio * distances[:, :1]
    candidates = centroids[indices]
    for rank in range(1, indices.shape[1]):
        pair_distances = _similarity_to_distance(
            np.einsum("pd,pnd->pn", candidates[:, rank], candidates[:, :rank])
        )
        is_assigned[:, rank] &= ~(
            is_assigned[:, :rank] & (pair_distances < distances[:, rank, None])
        ).any(axis=1)
    return indices, distances, is_assigned


def fit_balanced_centroids(points: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Fit spherical k-means, penalizing oversized clusters to balance cluster sizes."""
    count = min(count, len(points))
    centroids = points[
        np.random.default_rng(seed).choice(len(points), count, replace=False)
    ]
    penalty = np.zeros(count, np.float32)
    for _ in range(_KMEANS_ITERATIONS):
        nearest, distances = nearest_centroids(points, centroids, 2, penalty)
        cluster_sizes = np.bincount(nearest[:, 0], minlength=count)
        cluster_sums = np.column_stack(
            [np.bincount(nearest[:, 0], column, count) for column in points.T]
        )
        centroids[cluster_sizes > 0] = _l2_normalize(cluster_sums[cluster_sizes > 0])
        median_margin = np.median(distances[:, -1] ** 2 - distances[:, 0] ** 2) / 2
        penalty += (
            median_margin / 4 * np.minimum(cluster_sizes / cluster_sizes.mean() - 1, 2)
        )
    return centroids


@dataclass(frozen=True)
class CentroidGraph:
    """Graph whose ``links`` connect each centroid to its nearest neighbours and those at index offsets 1, 2, 4, ...

    Centroids are in random order, so the latter act as long-range links that let a search escape a cluster.
    """

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, degree: int) -> "CentroidGraph":
        node_ids = np.arange(len(centroids))[:, None]
        neighbours, _ = nearest_centroids(centroids, centroids, degree + 1)
        long_links = (
            node_ids + 2 ** np.arange((len(centroids) - 1).bit_length())
        ) % len(centroids)
        # Replace duplicate links with self-loops, which the search skips because the node is already visited.
        is_duplicate = (long_links[:, :, None] == neighbours[:, None, :]).any(axis=2)
        return cls(
            centroids,
            np.hstack([neighbours, np.where(is_duplicate, node_ids, long_links)]),
        )

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the ``beam`` nearest centroids found by best-first search."""
        results = [
            self._walk(batch, min(beam, len(self.centroids)))
            for batch in _blocks(queries)
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def _walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized beam search, expanding each query's nearest unexpanded centroid at every step."""
        shape = (len(queries), beam)
        indices = np.zeros(shape, int)
        distances = np.full(shape, np.inf)
        is_open = np.zeros(shape, bool)
        visited = np.zeros((len(queries), len(self.centroids)), bool)
        active = np.arange(len(queries))
        candidates = np.zeros((len(queries), 1), int)
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            similarity = np.einsum(
                "qd,qnd->qn", queries[active], self.centroids[candidates]
            )
            new_distances = np.where(
                is_new, _similarity_to_distance(similarity), np.inf
            )
            top_k = np.argsort(
                np.hstack([distances[active], new_distances]), axis=1, kind="stable"
            )[:, :beam]
            for beam_values, new_values in (
                (indices, candidates),
                (distances, new_distances),
                (is_open, is_new),
            ):
                beam_values[active] = np.take_along_axis(
                    np.hstack([beam_values[active], new_values]), top_k, 1
                )
            active = active[is_open[active].any(axis=1)]
            first_open = is_open[active].argmax(axis=1)
            is_open[active, first_open] = False
            candidates = self.links[indices[active, first_open]]
        return indices, distances
