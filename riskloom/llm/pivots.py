"""Exact nearest neighbour search with few distance evaluations, using LAESA (Mico, Oncina and Vidal, 1994).

By the triangle inequality, the difference between a point's and an entry's distances to any pivot is
a lower bound on the distance between them. Entries are visited in ascending order of that bound, and
the search stops once the bound exceeds the best distance found.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Pivot distances are stored as float32, so lower bounds are relaxed by more than the rounding error.
_ROUNDING_TOLERANCE = 2.0**-22


class NearestEntries(NamedTuple):
    """Each point's nearest `entry`, the exact `squared_distance` to it, and the number of distance `evaluations`."""

    entry: np.ndarray
    squared_distance: np.ndarray
    evaluations: np.ndarray


def choose_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select `n_pivots` points by farthest-first traversal, starting with the point farthest from the mean."""
    pivot_indices = [np.linalg.norm(points - points.mean(axis=0), axis=1).argmax()]
    while len(pivot_indices) < n_pivots:
        pivot_indices.append(
            pivot_distances(points, points[pivot_indices]).min(axis=1).argmax()
        )
    return points[pivot_indices]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each integer point (axis 0) to each pivot (axis 1)."""
    return np.sqrt(
        np.stack([_squared_norms(points - pivot) for pivot in pivots], axis=1)
    ).astype(np.float32)


def nearest_entries(
    points: np.ndarray,
    to_pivots: np.ndarray,
    entries: np.ndarray,
    from_pivots: np.ndarray,
) -> NearestEntries:
    """Find each point's nearest entry, given the `pivot_distances` of both. Ties go to the lowest index."""
    lower_bounds = np.zeros((len(points), len(entries)))
    for point_dists, entry_dists in zip(
        to_pivots.T.astype(float), from_pivots.T.astype(float)
    ):
        np.maximum(
            lower_bounds, np.abs(point_dists[:, None] - entry_dists), out=lower_bounds
        )
    lower_bounds -= _ROUNDING_TOLERANCE * (
        to_pivots.max(axis=1, keepdims=True) + from_pivots.max()
    )

    nearest = np.zeros(len(points), np.intp)
    best_sq_dists = np.full(len(points), np.iinfo(np.int64).max)
    active = np.arange(len(points))
    evaluations = np.zeros(len(points), np.int64)
    for candidates in lower_bounds.argsort(axis=1).T:
        active = active[
            lower_bounds[active, candidates[active]] <= np.sqrt(best_sq_dists[active])
        ]
        if not len(active):
            break
        entry_indices = candidates[active]
        sq_dists = _squared_norms(points[active] - entries[entry_indices])
        improved = (sq_dists < best_sq_dists[active]) | (
            (sq_dists == best_sq_dists[active]) & (entry_indices < nearest[active])
        )
        nearest[active[improved]], best_sq_dists[active[improved]] = (
            entry_indices[improved],
            sq_dists[improved],
        )
        evaluations[active] += 1
    return NearestEntries(nearest, best_sq_dists, evaluations)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
