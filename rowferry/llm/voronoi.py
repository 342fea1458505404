"""Geometry for a Voronoi kNN join: pivot selection, distance bounds between cells, and per-task search.

The inner product is not a metric, so vectors are first projected onto a unit sphere with one extra dimension
(Neyshabur and Srebro, 2015). There, the largest inner product corresponds to the smallest distance and the triangle
inequality holds. Distances only prune candidates, with a tolerance for rounding error; ranking uses exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rowferry.llm.arrays import flag_group_starts

# Well above the rounding error of a distance on the unit sphere.
DISTANCE_TOLERANCE = 1e-5

_MAX_SCORE = 2**63 - 1
_NO_SCORE = -(2**63)
_EXACT_DOUBLE_LIMIT = 2.0**52
_SCORES_PER_TILE = 1 << 21
_KMEANS_ITERATIONS = 5


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(others).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def find_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest pivot and the distance to it."""
    cells = np.empty(len(points), np.int32)
    min_distances = np.empty(len(points))
    for rows in _iter_slices(0, len(points), _SCORES_PER_TILE // len(pivots)):
        tile = distances(points[rows], pivots)
        cells[rows], min_distances[rows] = tile.argmin(axis=1), tile.min(axis=1)
    return cells, min_distances


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Return up to `max_pivots` distinct k-means centroids, initialized from the first points of a random `sample`."""
    pivots = np.unique(sample[:max_pivots], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        cells = find_nearest_pivots(sample, pivots)[0]
        sums = np.zeros_like(pivots)
        np.add.at(sums, cells, sample)
        cell_sizes = np.bincount(cells, minlength=len(pivots))
        pivots = sums[cell_sizes > 0] / cell_sizes[cell_sizes > 0, None]
    return pivots


@dataclass(frozen=True)
class SphereProjection:
    """Unit sphere projection for vectors with up to `dimensions` components and data norms up to `longest`."""

    dimensions: int
    longest: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert integer lists to matrix rows, right-padding shorter lists with zeros."""
        vectors = (
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        rows = np.zeros((len(vectors), self.dimensions), np.int64)
        rows[
            np.arange(self.dimensions) < vectors.value_lengths().to_numpy()[:, None]
        ] = vectors.flatten().to_numpy()
        return rows

    def data_points(self, vectors: np.ndarray) -> np.ndarray:
        """Scale data vectors by a common factor and append a component that gives each a unit norm."""
        scaled = vectors / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )

    def query_points(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize query vectors, since only their direction matters, and append a zero component.

        A zero vector stays at the origin, equidistant from all data points.
        """
        return np.column_stack(
            [
                vectors / np.maximum(_lengths(vectors), 1)[:, None],
                np.zeros(len(vectors)),
            ]
        )

    def distance_at(self, scores: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on the distance from each query to any data point with the given score."""
        return np.sqrt(
            np.maximum(
                2 - 2 * (scores / (np.maximum(query_norms, 1) * self.longest)), 0
            )
        )


def compute_search_radii(
    pivot_distances: np.ndarray, query_radii: np.ndarray, nearest_distances: np.ndarray
) -> np.ndarray:
    """Return a radius per cell within which each of its queries has at least k data points.

    `pivot_distances` holds the pairwise distances between pivots. Each row of `nearest_distances` holds the k smallest
    distances from a cell's data points to its pivot, padded with infinity. By the triangle inequality, the path
    through both pivots is an upper bound on the distance from a query to such a point.
    """
    kth = nearest_distances.shape[1] - 1
    return query_radii + np.array(
        [
            np.partition(row[:, None] + nearest_distances, kth, axis=None)[kth]
            for row in pivot_distances
        ]
    )


def group_cells(
    pivot_distances: np.ndarray, query_counts: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Yield groups of nearby cells with up to `capacity` queries per group.

    Cells without queries are skipped, and a cell that exceeds `capacity` forms its own group.
    """
    remaining = np.flatnonzero(query_counts)
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[-1], remaining], kind="stable")
        ]
        group_size = max(
            1, np.searchsorted(np.cumsum(query_counts[remaining]), capacity, "right")
        )
        yield remaining[:group_size]
        remaining = remaining[group_size:]


class IndexedVectors(NamedTuple):
    """Vectors with their ids, assigned cells and distances to their cells' pivots."""

    ids: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray
    distances: np.ndarray


class LocalSearch:
    """Top-`k` inner product search for a batch of queries, each bounded by its search radius in `radii`."""

    def __init__(
        self,
        projection: SphereProjection,
        pivots: np.ndarray,
        queries: IndexedVectors,
        radii: np.ndarray,
        k: int,
        skip_own: bool,
    ):
        self._sphere = projection
        self._pivots = pivots
        self._queries = queries
        self._skip_own = skip_own
        self._points = projection.query_points(queries.vectors)
        self._lengths = _lengths(queries.vectors)
        self._radii = radii.copy()
        self._scores, self._ids = np.full((2, len(radii), k), _NO_SCORE)
        self.compared = 0

    def scan(self, data: IndexedVectors) -> None:
        """Scan the cells of `data`, nearest first, skipping queries whose search radius does not reach the cell."""
        centroid_distances = distances(self._points.mean(axis=0)[None], self._pivots)[0]
        order = np.lexsort((data.ids, data.cells, centroid_distances[data.cells]))
        starts = np.flatnonzero(flag_group_starts(data.cells[order]))
        for start, stop in zip(starts, [*starts[1:], len(order)]):
            dist_to_pivot = distances(
                self._points, self._pivots[data.cells[order[start]], None]
            )[:, 0]
            # Lower-bound the distance to the cell by its radius and by the bisector between its pivot and the query's.
            lower_bounds = np.maximum(
                dist_to_pivot - data.distances[order[start:stop]].max(),
                (dist_to_pivot - self._queries.distances) / 2,
            )
            for rows in _iter_slices(
                start, stop, _SCORES_PER_TILE // len(dist_to_pivot)
            ):
                if len(
                    query_indices := np.flatnonzero(
                        lower_bounds <= self._radii + DISTANCE_TOLERANCE
                    )
                ):
                    self._compare(
                        query_indices, data.ids[order[rows]], data.vectors[order[rows]]
                    )

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, neighbour id and score for each neighbour found."""
        query_indices, ranks = np.nonzero(self._scores != _NO_SCORE)
        return (
            query_indices,
            self._ids[query_indices, ranks],
            self._scores[query_indices, ranks],
        )

    def _compare(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score `vectors`, which must be sorted by id, and update the top-k results and radii of the given queries."""
        scores = inner_products(self._queries.vectors[query_indices], vectors)
        self.compared += scores.size
        if self._skip_own:
            scores[self._queries.ids[query_indices, None] == ids] = _NO_SCORE
        can_improve = scores.max(axis=1) >= self._scores[query_indices, -1]
        query_indices, scores, k = (
            query_indices[can_improve],
            scores[can_improve],
            self._scores.shape[1],
        )
        batch_top_k = _top_k_indices(scores, min(k, len(ids)))
        scores = np.hstack(
            [
                self._scores[query_indices],
                np.take_along_axis(scores, batch_top_k, axis=1),
            ]
        )
        ids = np.hstack([self._ids[query_indices], ids[batch_top_k]])
        top_k = np.lexsort((ids, ~scores))[:, :k]
        self._scores[query_indices], self._ids[query_indices] = (
            np.take_along_axis(arr, top_k, axis=1) for arr in (scores, ids)
        )
        full_queries = query_indices[self._scores[query_indices, -1] > -_MAX_SCORE]
        kth_distances = self._sphere.distance_at(
            self._scores[full_queries, -1], self._lengths[full_queries]
        )
        self._radii[full_queries] = np.minimum(self._radii[full_queries], kth_distances)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the exact inner product of each query (row) and vector (column), clipped to the int64 range.

    Doubles are exact as long as the product of the two norms fits in the mantissa. Other pairs fall back to
    arbitrary-precision integers.
    """
    float_scores = queries.astype(float) @ vectors.astype(float).T
    query_norms = _lengths(queries)
    vector_norms = _lengths(vectors)
    if query_norms.max() * vector_norms.max() < _EXACT_DOUBLE_LIMIT:
        return float_scores.astype(np.int64)
    too_large = np.outer(query_norms, vector_norms) >= _EXACT_DOUBLE_LIMIT
    scores = np.where(too_large, 0, float_scores).astype(np.int64)
    for row in np.flatnonzero(too_large.any(axis=1)):
        exact_scores = vectors[too_large[row]].astype(object) @ queries[row].astype(
            object
        )
        scores[row, too_large[row]] = np.clip(exact_scores, -_MAX_SCORE, _MAX_SCORE)
    return scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` highest scores, breaking ties by lowest index."""
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > threshold
    tied = scores == threshold
    selected = above | tied & (
        np.cumsum(tied, axis=1) <= k - above.sum(axis=1, keepdims=True)
    )
    return np.nonzero(selected)[1].reshape(-1, k)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors, dtype=float).sum(axis=1))


def _iter_slices(start: int, stop: int, size: int) -> Iterator[slice]:
    size = max(size, 1)
    return (
        slice(offset, min(offset + size, stop)) for offset in range(start, stop, size)
    )
