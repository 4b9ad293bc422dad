"""Bounds on Euclidean distances from the distances to a few pivots.

The distances of a point to n pivots place it as the apex over the simplex that the pivots
span: n - 1 coordinates in its base, and the height above it. The distance of two apexes is never
more than that of their points; with one of them below the base instead, it is never less.
"""

from __future__ import annotations

import numpy as np


class Simplex:
    """The simplex of the given pivots; those that lie in the span of earlier ones are left out."""

    def __init__(self, pivots: np.ndarray) -> None:
        chosen, base = list(pivots[:1]), np.zeros((0, 0))
        for pivot in pivots[1:]:
            *at, height = self._apexes(distances(pivot[None], np.array(chosen)), base)[0]
            if height > 1e-6 * max(1.0, np.linalg.norm(at)):
                chosen.append(pivot)
                # A row for each pivot after the first: its coordinates, the last being its height.
                base = np.vstack([np.hstack([base, np.zeros((len(base), 1))]), [*at, height]])
        self.pivots, self.base = np.array(chosen), base

    @staticmethod
    def _apexes(to_pivots: np.ndarray, base: np.ndarray) -> np.ndarray:
        squares = to_pivots**2
        coordinates = np.zeros((len(squares), len(base) + 1))
        for k, pivot in enumerate(base):
            rest = squares[:, 0] - squares[:, k + 1] + pivot @ pivot
            coordinates[:, k] = (rest / 2 - coordinates[:, :k] @ pivot[:k]) / pivot[k]
        height = squares[:, 0] - np.sum(coordinates**2, axis=1)
        coordinates[:, -1] = np.sqrt(np.maximum(height, 0))
        return coordinates

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """The apex coordinates of each point; the last one is the height."""
        return self._apexes(distances(points, self.pivots), self.base)


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances from each point to each of a few others."""
    points, others = points.astype(float), others.astype(float)
    squares = np.sum(points**2, axis=1)[:, None] - 2 * points @ others.T + np.sum(others**2, axis=1)
    return np.sqrt(np.maximum(squares, 0))


def bounds(apexes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible squared distance between the points of two sets of apexes."""
    squares = np.sum(apexes**2, axis=1)[:, None] + np.sum(others**2, axis=1)
    base = squares - 2 * apexes[:, :-1] @ others[:, :-1].T
    heights = 2 * apexes[:, -1:] * others[:, -1]
    return base - heights, base + heights
