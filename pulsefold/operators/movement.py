"""Per-minute movement metrics from acceleration magnitude, independent of watch orientation."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.functions.numbers import finite_or_null, snap_to_zero
from pulsefold.operators.groups import join_back
from pulsefold.operators.readings import GRAVITY, get_acceleration_samples, timed

# Candidate frequencies in cycles per minute, covering cadences from a slow walk to a sprint.
FREQUENCIES_PER_MINUTE = range(30, 241)

_MINUTE_KEY = ["recording_id", "epoch_minute"]
_NOISE_TOLERANCE = 1e-9


def compute_intensity(samples: DataFrame) -> DataFrame:
    """Compute the sample count, mean_magnitude, enmo and mad per recording and minute.

    enmo is the mean excess of the magnitude over gravity, and mad is the magnitude's mean absolute
    deviation. mad needs the mean first, which is joined back to the samples because Spark can
    split a skewed minute in a join, but not in a window.
    """
    readings = timed(get_acceleration_samples(samples)).select(
        *_MINUTE_KEY, "magnitude"
    )
    means = readings.groupBy(*_MINUTE_KEY).agg(
        F.avg("magnitude").alias("mean_magnitude")
    )
    return (
        join_back(readings, means, _MINUTE_KEY)
        .groupBy(*_MINUTE_KEY)
        .agg(
            *alias_columns(
                samples="count(*)",
                mean_magnitude="max(mean_magnitude)",
                enmo=f"avg(greatest(magnitude - {GRAVITY}D, 0))",
                mad=snap_to_zero(
                    F.expr("avg(abs(magnitude - mean_magnitude))"), _NOISE_TOLERANCE
                ),
            )
        )
    )


def find_dominant_frequency(samples: DataFrame, min_samples: int) -> DataFrame:
    """Find the dominant frequency in each minute that has at least `min_samples` samples.

    Samples may be unevenly spaced, so the spectrum is a direct Fourier sum at each of
    `FREQUENCIES_PER_MINUTE`. The sums are additive, so each task transforms its own samples and
    Spark adds the partial spectra.
    """
    readings = timed(get_acceleration_samples(samples))
    eligible_minutes = (
        readings.groupBy(*_MINUTE_KEY)
        .agg(
            *alias_columns(
                samples="count(*)",
                mean_magnitude="avg(magnitude)",
                steps=F.coalesce(F.sum(finite_or_null("steps")), F.lit(0.0)),
            )
        )
        .filter(f"samples >= {min_samples}")
    )
    minute_cols = [*_MINUTE_KEY, "samples", "steps"]
    deviations = (
        join_back(readings.drop("steps"), eligible_minutes, _MINUTE_KEY)
        .selectExpr(
            *minute_cols,
            "t - epoch_minute * 60 AS second",
            "magnitude - mean_magnitude AS swing",
        )
        .sortWithinPartitions(*_MINUTE_KEY)
    )
    partial_spectra = deviations.mapInArrow(
        _compute_partial_spectra,
        f"{deviations.select(minute_cols).schema.toDDL()}, re array<double>, im array<double>",
    )
    spectra = (
        partial_spectra.selectExpr(
            *minute_cols, "posexplode(arrays_zip(re, im)) AS (line, term)"
        )
        .groupBy(
            *minute_cols, F.expr(f"line + {FREQUENCIES_PER_MINUTE.start} AS cycles")
        )
        .agg(
            *alias_columns(amplitude="2 * hypot(sum(term.re), sum(term.im)) / samples")
        )
    )
    return (
        spectra.selectExpr(
            "*", "max(amplitude) OVER (PARTITION BY recording_id, epoch_minute) top"
        )
        .filter(f"amplitude >= top - {_NOISE_TOLERANCE}")
        .groupBy(*minute_cols)
        .agg(
            *alias_columns(
                cycles_per_minute="min(cycles)",
                amplitude=snap_to_zero(
                    F.min_by("amplitude", "cycles"), _NOISE_TOLERANCE
                ),
            )
        )
    )


def _compute_partial_spectra(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield Fourier sums at `FREQUENCIES_PER_MINUTE` for each run of rows from the same minute."""
    for batch in filter(len, batches):
        id_codes = batch["recording_id"].dictionary_encode().indices.to_numpy()
        key_changed = (np.diff(id_codes) != 0) | (
            np.diff(batch["epoch_minute"].to_numpy()) != 0
        )
        run_starts = np.flatnonzero(np.append(True, key_changed))

        # Multiply by the phase factor to step to the next frequency, avoiding a sine per term.
        phase_factor = np.exp(-2j * np.pi * batch["second"].to_numpy() / 60)
        terms = batch["swing"].to_numpy() * phase_factor**FREQUENCIES_PER_MINUTE.start
        sums = np.empty((len(run_starts), len(FREQUENCIES_PER_MINUTE)), dtype=complex)
        for frequency_bin in range(len(FREQUENCIES_PER_MINUTE)):
            sums[:, frequency_bin] = np.add.reduceat(terms, run_starts)
            terms *= phase_factor

        minutes = batch.drop_columns(["second", "swing"]).take(run_starts)
        minutes = minutes.append_column("re", pa.array(list(sums.real)))
        yield minutes.append_column("im", pa.array(list(sums.imag)))
