import random
from datetime import date
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from pulsefold.operators import kmeans
from pulsefold.plans.models import change_points
from pulsefold.plans.models.activity import activity_classifier
from pulsefold.plans.models.anomalies import unusual_recordings
from pulsefold.plans.models.baselines import clipped_heart_rate_baseline
from pulsefold.plans.models.calibration import accelerometer_offsets
from pulsefold.plans.models.change_points import heart_rate_change_points
from pulsefold.plans.models.imputation import impute_heart_rate
from pulsefold.plans.models.states import minute_states
from pulsefold.sql_definitions import load_sql_definition
from tests.support.results import (
    assert_same_rows,
    run_sql_definition,
    records,
    run_sql,
    collect_tuples,
)
from tests.support.rows import (
    at,
    flat_header,
    flat_sample,
    grouped_header,
    grouped_samples,
)

LABELLED_MINUTES_SQL = f"SELECT recording_id, minute, label FROM ({load_sql_definition('labelled_minutes')})"

# The last minute of 2024-01-01, as an offset in minutes from the row builders' base timestamp.
BEFORE_MIDNIGHT = 23 * 60 + 1


def make_minute_series_tables(
    series: dict[str, list], steps: dict[str, list] | None = None, first=0
) -> dict:
    """Build grouped-layout tables from each recording's per-minute heart rates and step counts."""
    samples = []
    for recording_id, rates in series.items():
        times = [60 * (first + minute) for minute in range(len(rates))]
        step_counts = (steps or {}).get(recording_id, [])
        step_times = [
            t
            for t, count in zip(times, step_counts, strict=False)
            for _ in range(count)
        ]
        samples += grouped_samples(
            recording_id, times, list(zip(times, rates, strict=True)), step_times
        )
    return {
        "grouped_recordings": map(grouped_header, series),
        "grouped_samples": samples,
    }


def test_distributed_clipping_matches_reference_sql(spark, study):
    result_df = clipped_heart_rate_baseline(spark, study, group_limit=60)
    assert_same_rows(
        result_df, run_sql_definition("clipped_heart_rate_baseline", study)
    )


def test_distributed_calibration_matches_reference_sql(spark, study):
    result_df = accelerometer_offsets(spark, study, group_limit=60)
    assert_same_rows(result_df, run_sql_definition("accelerometer_offsets", study))


def brute_force_phases(rows: list[tuple[int, int]]) -> list[list]:
    def cost(segment):
        rates = [bpm for _, bpm in segment]
        return sum(bpm**2 for bpm in rates) - Fraction(sum(rates) ** 2, len(rates))

    splits = range(3, len(rows) - 2)
    gains = {
        split: cost(rows) - cost(rows[:split]) - cost(rows[split:]) for split in splits
    }
    best_split = max(gains, key=gains.get, default=None)
    if best_split is None or gains[best_split] <= 500:
        return [rows] if rows else []
    return brute_force_phases(rows[:best_split]) + brute_force_phases(rows[best_split:])


def test_change_points_match_brute_force(spark, tables):
    rng = random.Random(5)
    series = {
        "tie": [60] * 3 + [90] + [120] * 3,
        "gain of exactly 500": [60] * 10 + [70] * 10,
        "short": [60, 60, 200, 200, 200],
        "no pulse": [0, None],
    }
    for i in range(40):
        levels = (rng.choice([0, None, 60, 70, 75, 120]) for _ in range(12))
        series[f"r{i}"] = [bpm for bpm in levels for _ in range(rng.randint(1, 8))]

    expected = [
        (
            name,
            at(60 * phase[0][0]),
            at(60 * phase[-1][0]),
            len(phase),
            np.mean([bpm for _, bpm in phase]),
        )
        for name, rates in sorted(series.items())
        for phase in brute_force_phases([row for row in enumerate(rates) if row[1]])
    ]
    assert (
        collect_tuples(
            heart_rate_change_points(spark, tables(**make_minute_series_tables(series)))
        )
        == expected
    )


@pytest.mark.parametrize("noise", [0, 15])
def test_block_pruning_preserves_segments_and_skips_most_splits(monkeypatch, noise):
    rates = np.tile([60] * 7 + [120] * 5, 500)
    rates += np.random.default_rng(1).integers(0, noise + 1, 6000)
    best_cut_spy = Mock(wraps=change_points._best_cut)
    monkeypatch.setattr(change_points, "_best_cut", best_cut_spy)

    def segment_and_count_candidates(block_size: int) -> tuple[list, int]:
        monkeypatch.setattr(change_points, "_BLOCK", block_size)
        best_cut_spy.reset_mock()
        segments = list(change_points._find_segments(rates, min_size=3, min_gain=500))
        return segments, sum(len(call.args[-1]) for call in best_cut_spy.call_args_list)

    (pruned, pruned_count), (full, full_count) = segment_and_count_candidates(
        16
    ), segment_and_count_candidates(10**4)
    assert pruned == full
    assert pruned_count < full_count / 3


def test_classifier_beats_majority_baseline_and_is_deterministic(
    spark, study, tmp_path
):
    result_df = activity_classifier(spark, study, str(tmp_path))
    expected = run_sql(f"{LABELLED_MINUTES_SQL} WHERE minute >= '2024-03-11'", study)
    assert_same_rows(result_df.drop("predicted"), expected)

    labelled = collect_tuples(
        result_df.where("label IS NOT NULL"), "label", "predicted"
    )
    accuracy = np.mean([label == predicted for label, predicted in labelled])
    assert 1 - accuracy <= 0.5 * np.mean([label != "rest" for label, _ in labelled])
    accuracy_df = spark.read.parquet(f"{tmp_path}/activity_accuracy.parquet")
    accuracy_by_label = dict(collect_tuples(accuracy_df, "label", "accuracy"))
    assert accuracy_by_label[None] == pytest.approx(accuracy)
    assert PipelineModel.load(f"{tmp_path}/activity_model").stages
    assert collect_tuples(activity_classifier(spark, study)) == collect_tuples(
        result_df
    )


def test_labels_require_all_diary_entries_to_agree(spark, awkward):
    result_df = activity_classifier(spark, awkward, test_from=date(1700, 1, 1))
    assert_same_rows(
        result_df.drop("predicted"), run_sql(LABELLED_MINUTES_SQL, awkward)
    )
    assert result_df.where("predicted IS NOT NULL").isEmpty()


def test_holdout_labels_do_not_leak_into_training(spark, tables):
    def make_label(label_id, day, activity):
        interval = {"started_at": at(day * 86_400), "ended_at": at(day * 86_400 + 60)}
        return {
            "label_id": label_id,
            "recording_id": "a",
            "activity": activity,
            **interval,
        }

    data = tables(
        flat_recordings=[flat_header("a")],
        flat_samples=[flat_sample("a", 0, 60), flat_sample("a", 86_400, 170, x=None)],
        activity_labels=[make_label(1, 0, "Rest "), make_label(2, 1, "run")],
    )
    result_df = activity_classifier(spark, data, test_from=date(2024, 1, 2))
    assert collect_tuples(result_df, "label", "predicted") == [("run", "rest")]


def test_imputation_has_no_target_leakage(spark, tables):
    rng = random.Random(6)
    rates = [70 + minute % 17 + rng.randint(0, 4) for minute in range(100)]

    def estimate_at_midnight(actual_bpm):
        series = make_minute_series_tables(
            {"a": [*rates[:90], actual_bpm, *rates[90:]]}, first=BEFORE_MIDNIGHT - 89
        )
        result_df = impute_heart_rate(
            spark, tables(**series), test_from=date(2024, 1, 2)
        )
        return collect_tuples(result_df, "minute", "estimate")[0]

    assert estimate_at_midnight(200) == estimate_at_midnight(None)


@pytest.mark.parametrize(("before", "estimate"), [(0, None), (80, 80)])
def test_imputation_with_minimal_training_data(spark, tables, before, estimate):
    data = tables(
        **make_minute_series_tables({"a": [before, 90]}, first=BEFORE_MIDNIGHT)
    )
    result_df = impute_heart_rate(spark, data, test_from=date(2024, 1, 2))
    assert collect_tuples(result_df.where("role = 'test'"), "estimate") == [(estimate,)]


@pytest.mark.parametrize("data", ["study", "awkward"])
def test_state_centroids_match_cluster_means(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    minutes = run_sql(
        f"""SELECT recording_id, minute, heart_rate, step_count, ln(0.01 + mad)
            FROM ({load_sql_definition("flat_minutes")})
            JOIN ({load_sql_definition("movement_intensity")}) USING (recording_id, minute)
            WHERE heart_rate > 0 ORDER BY ALL""",
        data_dir,
    )
    result_df = minute_states(spark, data_dir, str(tmp_path))
    assert_same_rows(result_df.select("recording_id", "minute"), minutes.select([0, 1]))

    features = minutes.select([2, 3, 4]).to_pandas().to_numpy(float)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    *_, states, distances = map(np.array, zip(*collect_tuples(result_df), strict=True))
    centroids = np.array([features[states == state].mean(axis=0) for state in range(5)])
    distance_matrix = np.linalg.norm(features[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, distance_matrix[np.arange(len(features)), states], atol=1e-9
    )
    assert (distance_matrix.argmin(axis=1) == states).mean() >= 0.99
    assert (distances**2).mean() <= 1
    stored_centroids = collect_tuples(
        spark.read.parquet(f"{tmp_path}/state_centres.parquet")
    )
    np.testing.assert_allclose(
        [centroid for _, *centroid in stored_centroids], centroids, atol=1e-9
    )
    assert [
        row[2] for row in collect_tuples(minute_states(spark, data_dir))
    ] == states.tolist()


def test_identical_minutes_are_assigned_same_state(spark, tables):
    samples = [flat_sample("a", 60 * minute) for minute in range(7)]
    result_df = minute_states(
        spark, tables(flat_recordings=[flat_header("a")], flat_samples=samples)
    )
    assert collect_tuples(result_df, "state", "distance") == [(0, 0)] * 7


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_MAX_ITERATIONS", 2)
    monkeypatch.setattr(kmeans, "_best_start", lambda *_: [[0.0], [1.0]])
    with pytest.raises(RuntimeError, match="not settled"):
        kmeans.k_means(spark.range(1000).selectExpr("double(id) AS x"), ["x"], 2)


def test_kmeans_reinitializes_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_best_start", lambda *_: [[0.0], [1e6]])
    assignments_df, _ = kmeans.k_means(
        spark.range(10).selectExpr("id DIV 5 * 9D AS x"), ["x"], 2
    )
    assert set(collect_tuples(assignments_df)) == {(0, 0, 0), (9, 1, 0)}


def test_doubled_and_halved_heart_rates_rank_most_anomalous(spark, tables):
    rng = random.Random(9)
    steps = [0] * 10 + [100] * 6 + [0] * 4

    def generate_rates(scale):
        resting_bpm = rng.uniform(58, 80)
        return [
            scale * (resting_bpm + 0.3 * count + rng.uniform(-3, 3)) for count in steps
        ]

    series = {f"sound {i}": generate_rates(1) for i in range(20)}
    series |= {"doubled": generate_rates(2), "halved": generate_rates(0.5)}
    data = tables(**make_minute_series_tables(series, dict.fromkeys(series, steps)))
    top_anomalies_df = unusual_recordings(spark, data).where("rank <= 2")
    assert collect_tuples(top_anomalies_df, "recording_id") == [
        ("doubled",),
        ("halved",),
    ]


def test_stuck_and_unresponsive_sensors_rank_most_anomalous(spark, tables):
    rng = random.Random(8)
    steps = [0] * 10 + [100] * 6 + [0] * 4

    def generate_rates(bpm_per_step):
        return [70 + bpm_per_step * count + rng.uniform(-3, 3) for count in steps]

    series = {f"sound {i}": generate_rates(rng.uniform(0.25, 0.35)) for i in range(20)}
    series |= {"stuck": [72] * 20, "deaf": generate_rates(0), "short": [70]}
    data = tables(**make_minute_series_tables(series, dict.fromkeys(series, steps)))
    ranked = sorted(
        records(unusual_recordings(spark, data)), key=lambda row: row["rank"]
    )
    assert len(ranked) == len(series)
    assert [row["recording_id"] for row in ranked[:2]] == ["stuck", "deaf"]
    assert (ranked[1]["rank"], ranked[1]["reason"]) == (2, "response_to_steps")
    assert ranked[2]["score"] < 3 < ranked[1]["score"]
    assert (ranked[-1]["recording_id"], ranked[-1]["score"]) == ("short", 0)
