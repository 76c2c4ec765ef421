"""Assign each subvector to its nearest centroid, using distance bounds to skip most distance computations.

Each subvector stores an upper bound on the distance to its assigned centroid and a lower bound on the distance to any
other. Each bound records the codebook version (*stamp*) it was computed against, and is never loosened in storage. On
use, it is widened by the centroids' net displacement since that version. This norm of the summed updates is at most
the sum of the updates' norms, and much smaller for a centroid that oscillates (Newling and Fleuret, 2016).

Bounds are rounded outwards to integers and compared strictly, so neither rounding nor a tie can hide a reassignment.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

_MAX_DISTANCE = np.iinfo(np.int64).max


class Bounds(NamedTuple):
    """Centroid assignments and distance bounds. Every array has one row per vector and one column per subspace."""

    entry: np.ndarray
    upper: np.ndarray
    upper_stamp: np.ndarray
    lower: np.ndarray
    lower_stamp: np.ndarray

    @classmethod
    def unknown(cls, n_vectors: int, n_subspaces: int) -> "Bounds":
        """Create initial bounds that prune no centroids."""
        return cls(*np.zeros((len(cls._fields), n_vectors, n_subspaces), np.int64))


@dataclass(frozen=True)
class CodebookHistory:
    """All codebook versions so far, indexed by version, subspace, centroid and component."""

    books: np.ndarray

    @property
    def current(self) -> np.ndarray:
        return self.books[-1]

    @property
    def stamp(self) -> int:
        return len(self.books) - 1

    def followed_by(self, codebooks: np.ndarray) -> "CodebookHistory":
        return CodebookHistory(np.concatenate([self.books, codebooks[None]]))

    @cached_property
    def displacement(self) -> np.ndarray:
        """Euclidean distance from each past centroid to its current position, by version, subspace and centroid."""
        return _ceil_sqrt(squared_distance(self.books, self.current))

    @cached_property
    def rival_displacement(self) -> np.ndarray:
        """Maximum displacement among the other centroids in the same subspace, indexed like ``displacement``."""
        is_other_centroid = ~np.eye(self.books.shape[2], dtype=bool)
        return (self.displacement[:, :, None, :] * is_other_centroid).max(axis=-1)


def squared_distance(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return exact squared Euclidean distances along the last axis."""
    difference = points - others
    return np.einsum("...c,...c->...", difference, difference)


def reassign_centroids(
    subvectors: np.ndarray, bounds: Bounds, history: CodebookHistory
) -> int:
    """Set ``bounds.entry`` to each subvector's nearest current centroid, and return how many needed a full rescan.

    Ties go to the lowest centroid index. ``subvectors`` is indexed by vector, subspace and component.
    """
    all_subspaces = np.arange(subvectors.shape[1])
    upper = (
        bounds.upper
        + history.displacement[bounds.upper_stamp, all_subspaces, bounds.entry]
    )
    lower = (
        bounds.lower
        - history.rival_displacement[bounds.lower_stamp, all_subspaces, bounds.entry]
    )

    # Tighten the upper bound first: one distance, to the assigned centroid, often avoids a full rescan.
    candidates = vector_idx, subspace_idx = np.nonzero(upper >= lower)
    bounds.upper[candidates] = _ceil_sqrt(
        squared_distance(
            subvectors[candidates],
            history.current[subspace_idx, bounds.entry[candidates]],
        )
    )
    bounds.upper_stamp[candidates] = history.stamp

    needs_rescan = bounds.upper[candidates] >= lower[candidates]
    _rescan_centroids(
        subvectors,
        bounds,
        history,
        (vector_idx[needs_rescan], subspace_idx[needs_rescan]),
    )
    return int(needs_rescan.sum())


def _rescan_centroids(
    subvectors: np.ndarray,
    bounds: Bounds,
    history: CodebookHistory,
    indices: tuple[np.ndarray, np.ndarray],
) -> None:
    points, (_, subspace_idx) = subvectors[indices], indices
    centroid_distances = [
        squared_distance(points, centroids[subspace_idx])
        for centroids in history.current.swapaxes(0, 1)
    ]
    distances = np.column_stack(
        [*centroid_distances, np.full(len(points), _MAX_DISTANCE)]
    )
    nearest, second_nearest = np.partition(distances, 1, axis=1)[:, :2].T
    bounds.entry[indices] = distances.argmin(axis=1)
    bounds.upper[indices], bounds.lower[indices] = _ceil_sqrt(nearest), np.sqrt(
        second_nearest
    ).astype(np.int64)
    bounds.upper_stamp[indices] = bounds.lower_stamp[indices] = history.stamp


def _ceil_sqrt(squares: np.ndarray) -> np.ndarray:
    return np.ceil(np.sqrt(squares)).astype(np.int64)
