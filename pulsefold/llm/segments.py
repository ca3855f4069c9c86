"""Find the maximal scoring segments of a sequence and estimate their statistical significance.

Based on Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences"
(1999), and Karlin and Altschul, "Methods for Assessing the Statistical Significance of Molecular
Sequence Features by Using General Scoring Schemes" (1990).
"""

from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Segments below this score are noise and carry no information about the distribution's tail.
TAIL_THRESHOLD = 1.0


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _CandidateSegment(NamedTuple):
    """A segment with the cumulative scores `before` and `after` it.

    `lower` is the index of the closest earlier candidate with a smaller `before`, or -1 if none.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal scoring segments in a single pass, as half-open intervals.

    These are the highest-scoring segment and, recursively, the highest to its left and right.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    candidates: list[_CandidateSegment] = []
    for start, before, after in zip(
        positive_idx.tolist(), prefix_sums[positive_idx], prefix_sums[positive_idx + 1]
    ):
        end, lower = start + 1, len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].before >= before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].after >= after:
                break
            previous = candidates[lower]
            del candidates[lower:]
            start = previous.start
            before = previous.before
            lower = previous.lower
        candidates.append(_CandidateSegment(start, end, before, after, lower))
    return [
        Segment(seg.start, seg.end, float(seg.after - seg.before)) for seg in candidates
    ]


class ExtremeValueModel(NamedTuple):
    """Null model for segment scores in benign text.

    In n tokens, `n * rate * exp(-decay * (s - TAIL_THRESHOLD))` segments are expected to score at
    least s.
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, n_tokens: int, n_segments: int, total_excess: float) -> Self:
        """Fit to the count and total excess of segments above `TAIL_THRESHOLD`, add-one smoothed."""
        return cls(
            (n_segments + 1) / (n_tokens + 1), (n_segments + 1) / (total_excess + 1)
        )

    def surprise(self, score: Column, n_tokens: Column) -> Column:
        """Return the negative log E-value of `score` for a benign text of `n_tokens` tokens."""
        return self.decay * (score - TAIL_THRESHOLD) - F.log(self.rate * n_tokens)
