"""Signatures for unit vectors based on their nearest reference points (Tellez et al., 2011).

Similar vectors rank the reference points (pivots) in nearly the same order, so they share most of their nearest pivots.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

# Margin that keeps triangle-inequality bounds valid under floating-point error.
_ANGLE_TOLERANCE = 1e-6
_DOT_PRODUCT_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class Pivots:
    """Unit vectors (``points``) separated by more than twice ``angle``, the maximum angle between matching vectors.

    Closer pivots would split a near-duplicate cluster arbitrarily. The separation also avoids pairwise comparisons:
    vectors in a pivot's core (within half the angle of it) all match each other and never match another core.
    """

    points: np.ndarray
    angle: float

    @classmethod
    def choose(cls, sample: np.ndarray, max_pivots: int, threshold: float) -> Self:
        """Select up to ``max_pivots`` from shuffled unit vectors, using the centroid of each one's near-duplicates."""
        angle = math.acos(threshold)
        max_cosine = math.cos(min(2 * angle + _ANGLE_TOLERANCE, math.pi))
        points = np.empty((max_pivots, sample.shape[1]))
        num_selected = 0
        is_unassigned = np.ones(len(sample), bool)
        for index, vector in enumerate(sample):
            if num_selected < max_pivots and is_unassigned[index]:
                is_near_duplicate = sample @ vector >= threshold - _ANGLE_TOLERANCE
                is_unassigned &= ~is_near_duplicate
                cluster_sum = sample[is_near_duplicate].sum(axis=0)
                points[num_selected] = cluster_sum / np.linalg.norm(cluster_sum)
                num_selected += int(
                    (points[:num_selected] @ points[num_selected] < max_cosine).all()
                )
        return cls(points[:num_selected], angle)

    def describe(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each unit vector's ``k`` nearest pivots, nearest first, and whether it is in a core."""
        k = min(k, len(self.points))
        core_angle = self.angle / 2 - _ANGLE_TOLERANCE
        signatures, in_core = [], []
        for batch in np.array_split(
            vectors, len(vectors) * len(self.points) // _DOT_PRODUCT_BATCH_SIZE + 1
        ):
            cosines = batch[:, : self.points.shape[1]] @ self.points.T
            top_k = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            order = np.argsort(
                -np.take_along_axis(cosines, top_k, axis=1), axis=1, kind="stable"
            )
            signatures.append(np.take_along_axis(top_k, order, axis=1))
            in_core.append(
                (cosines.max(axis=1) > math.cos(core_angle)) & (core_angle > 0)
            )
        return np.concatenate(signatures).astype(np.int32), np.concatenate(in_core)


def count_shared_pivots(
    left: np.ndarray, right: np.ndarray, min_pivot: int
) -> np.ndarray:
    """Count the pivots shared by each pair of ``left`` and ``right`` signatures; 0 if any is below ``min_pivot``.

    A pair appears in the posting list of every pivot it shares, so it is only counted under the lowest pivot index.
    """
    pivots, inverse = np.unique(left, return_inverse=True)
    positions = np.minimum(np.searchsorted(pivots, right), len(pivots) - 1)
    row, slot = np.nonzero(pivots[positions] == right)
    votes = np.zeros((len(pivots), len(right)), np.int16)
    votes[positions[row, slot], row] = np.where(
        right[row, slot] < min_pivot, -left.shape[1], 1
    )
    return np.maximum(sum(votes[column] for column in inverse.reshape(left.shape).T), 0)
