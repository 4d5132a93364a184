"""Find all maximal-scoring segments of a sequence and estimate their statistical significance."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self


class Segment(NamedTuple):
    start: int
    stop: int
    score: float


class _Candidate(NamedTuple):
    start: int
    stop: int
    total_before: float
    total_after: float
    lower: int


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], background_score: float
) -> list[Segment]:
    """Find the best segment and, recursively, the best ones on either side, in linear time (Ruzzo and Tompa, 1999).

    Tokens at the ascending ``positions`` have positive ``scores``; all others have the negative ``background_score``.
    A new candidate merges with the nearest earlier one that starts at a lower running total, unless that one also ends
    at least as high. Each candidate stores a back-pointer (``lower``), so the search skips candidates already checked.
    """
    candidates: list[_Candidate] = []
    total, num_scanned = 0.0, 0
    for position, score in zip(positions, scores):
        start = position
        total_before = total + background_score * (position - num_scanned)
        total = total_before + score
        num_scanned = position + 1
        lower_idx = len(candidates) - 1
        while lower_idx >= 0:
            previous = candidates[lower_idx]
            if previous.total_before < total_before:
                if previous.total_after >= total:
                    break
                start = previous.start
                total_before = previous.total_before
                del candidates[lower_idx:]
            lower_idx = previous.lower
        candidates.append(
            _Candidate(start, num_scanned, total_before, total, lower_idx)
        )
    return [
        Segment(segment.start, segment.stop, segment.total_after - segment.total_before)
        for segment in candidates
    ]


@dataclass(frozen=True)
class SegmentNullModel:
    """Extreme-value null distribution of segment scores in clean text (Karlin and Altschul, 1990).

    Segments occur at ``rate`` per token, and their scores above the minimum ``least`` are exponentially distributed
    with rate ``decay``. A text's maximum score then follows a Gumbel distribution that shifts with its log length.
    """

    rate: float
    decay: float
    least: float

    @classmethod
    def fitted(
        cls, num_tokens: int, num_segments: int, total_score: float, least: float = 0.0
    ) -> Self:
        """Fit the model from totals over clean texts.

        Smoothing adds one pseudo-segment with score ``least + 1``, because log-odds scores have a decay rate of 1.
        """
        return cls(
            (num_segments + 1) / (num_tokens + 1),
            (num_segments + 1) / (total_score - num_segments * least + 1),
            least,
        )

    def surprise(self, score: float, num_tokens: int) -> float:
        """Return -log of the E-value: the expected number of segments scoring >= ``score`` in clean text this long."""
        return self.decay * (score - self.least) - math.log(self.rate * num_tokens)

    def p_value(self, score: float, num_tokens: int) -> float:
        """Return the probability that the best segment in a clean text of this length scores at least ``score``."""
        return -math.expm1(-math.exp(-self.surprise(score, num_tokens)))
