"""Heart rate change point detection using binary segmentation."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.clock import epoch_minute_to_timestamp
from pulsefold.functions.columns import alias_columns
from pulsefold.layouts import GROUPED
from pulsefold.sources.tables import Tables

# Block size for pruning candidate split points in long segments.
_BLOCK = 512


def heart_rate_change_points(
    spark: SparkSession, data: Tables, min_minutes: int = 3, min_gain: int = 500
) -> DataFrame:
    """Split each grouped recording's minutes with a pulse into segments of steady heart rate.

    A segment is split at the point that most reduces its sum of squared deviations, provided the
    reduction exceeds `min_gain` and both sides have at least `min_minutes`. Each recording is
    segmented in a single task, which is safe because validation limits it to a year of minutes.
    """

    @F.pandas_udf(
        "array<struct<start: bigint, end: bigint, minutes: bigint, heart_rate: double>>"
    )
    def segment_recordings(
        minute_arrays: pd.Series, heart_rate_arrays: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                [
                    dict(
                        start=minutes[start],
                        end=minutes[stop - 1],
                        minutes=stop - start,
                        heart_rate=bpm[start:stop].mean(),
                    )
                    for start, stop in _find_segments(bpm, min_minutes, min_gain)
                ]
                for minutes, bpm in zip(minute_arrays, heart_rate_arrays, strict=True)
            ]
        )

    return (
        GROUPED.read_minutes(spark, data)
        .where("heart_rate > 0")
        .groupBy("recording_id")
        .agg(
            *alias_columns(
                series="sort_array(collect_list(struct(epoch_minute, heart_rate)))"
            )
        )
        .select(
            "recording_id",
            F.inline(segment_recordings("series.epoch_minute", "series.heart_rate")),
        )
        .select(
            "recording_id",
            *alias_columns(
                first_minute=epoch_minute_to_timestamp("start"),
                last_minute=epoch_minute_to_timestamp("end"),
            ),
            "minutes",
            "heart_rate",
        )
    )


def _find_segments(
    values: np.ndarray, min_size: int, min_gain: int
) -> Iterator[tuple[int, int]]:
    """Yield segments as half-open index ranges, splitting until no gain exceeds `min_gain`."""
    sums = np.append(0.0, np.cumsum(values - values[0], dtype=float))
    blocks = sums[: len(sums) // _BLOCK * _BLOCK].reshape(-1, _BLOCK)
    interpolated = np.linspace(blocks[:, 0], blocks[:, -1], _BLOCK, axis=1)
    max_deviations = np.abs(blocks - interpolated).max(axis=1)

    pending = [(0, len(values))]
    while pending:
        start, stop = pending.pop()
        gain, split = _best_cut(
            sums,
            start,
            stop,
            _find_candidate_splits(sums, max_deviations, start, stop, min_size),
        )
        if gain > min_gain:
            pending += [(split, stop), (start, split)]
        else:
            yield start, stop


def _find_candidate_splits(
    sums: np.ndarray, max_deviations: np.ndarray, start: int, stop: int, min_size: int
) -> np.ndarray:
    """Return a segment's candidate split points, pruning blocks that cannot contain the best one.

    Within a block, the cumulative sums differ from a straight line by at most its max deviation,
    which bounds the imbalance. A block is pruned if it cannot match the best gain at the block
    boundaries or segment ends. This avoids repeated full scans of periodic data, where each split
    removes only one period.
    """
    low, high = start + min_size, stop - min_size + 1
    blocks = np.arange(low // _BLOCK + 2, high // _BLOCK - 1)
    if len(blocks) == 0:
        return np.arange(low, high)
    head = np.arange(low, blocks[0] * _BLOCK)
    tail = np.arange((blocks[-1] + 1) * _BLOCK, high)
    boundaries = blocks * _BLOCK + np.array([[0], [_BLOCK - 1]])
    imbalance, size_product = _compute_split_stats(
        sums, start, stop, np.concatenate([head, *boundaries, tail])
    )
    gain_threshold = (imbalance**2 / size_product).max() * (1 - 1e-6)

    imbalance, size_product = _compute_split_stats(sums, start, stop, boundaries)
    imbalance_bound = np.abs(imbalance).max(axis=0) + max_deviations[blocks] * (
        stop - start
    )
    candidate_blocks = blocks[
        imbalance_bound**2 / size_product.min(axis=0) >= gain_threshold
    ]
    return np.concatenate(
        [head, *(candidate_blocks[:, None] * _BLOCK + np.arange(_BLOCK)), tail]
    )


def _compute_split_stats(
    sums: np.ndarray, start: int, stop: int, cuts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each split's imbalance (scaled CUSUM) and the product of its left and right sizes.

    A split's gain is proportional to the squared imbalance divided by the size product.
    """
    left_sum = sums[cuts] - sums[start]
    total_sum = sums[stop] - sums[start]
    return left_sum * (stop - start) - total_sum * (cuts - start), (cuts - start) * (
        stop - cuts
    )


def _best_cut(
    sums: np.ndarray, start: int, stop: int, cuts: np.ndarray
) -> tuple[Fraction, int]:
    """Return the largest cost reduction among ascending `cuts` and the first split achieving it.

    Candidates are shortlisted using floats, then compared as exact fractions so that rounding
    error cannot affect tie-breaking.
    """
    imbalance, size_product = _compute_split_stats(sums, start, stop, cuts)
    gains = imbalance**2 / size_product
    if not gains.any():
        return Fraction(0), start

    def compute_exact_gain(split: int) -> Fraction:
        left_sum = int(sums[split] - sums[start])
        total_sum = int(sums[stop] - sums[start])
        exact_imbalance = left_sum * (stop - start) - total_sum * (split - start)
        return Fraction(
            exact_imbalance**2, (stop - start) * (split - start) * (stop - split)
        )

    best_split = max(
        cuts[gains >= gains.max() * (1 - 1e-9)].tolist(), key=compute_exact_gain
    )
    return compute_exact_gain(best_split), best_split
