import json
import math
import posixpath
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsefold.functions import clock, identity, json_text, numbers, paths
from tests.support.rows import INF, NAN, T0

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
FIRST_MINUTE = T0 // 60


@pytest.fixture(scope="module")
def apply(spark):
    """Evaluate a column function on lists of arguments, one list per parameter."""

    def evaluate(column_fn, *columns):
        table = pa.table({f"c{index}": values for index, values in enumerate(columns)})
        result_df = spark.createDataFrame(table).select(column_fn(*table.column_names))
        return result_df.toArrow().column(0).to_pylist()

    return evaluate


def test_round_to_int_rounds_half_to_even(apply):
    values = [70.5, 71.5, -0.5, 70.500001, NAN, INF, 1e300, None]
    assert apply(numbers.round_to_int, values) == [
        70,
        72,
        0,
        71,
        None,
        None,
        None,
        None,
    ]


def test_truncate_to_int_rounds_toward_zero(apply):
    assert apply(numbers.truncate_to_int, [3.75, -3.75, NAN, -INF]) == [
        3,
        -3,
        None,
        None,
    ]


def test_round_2dp_matches_python_float_rounding(apply):
    values = [n / 1000 for n in range(-20_000, 20_001)] + [
        n / 64 for n in range(-999, 999)
    ]
    assert apply(numbers.round_2dp, values) == [round(value, 2) for value in values]


@few_examples
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_round_2dp_matches_python_at_any_magnitude(apply, values):
    assert apply(numbers.round_2dp, values) == [round(value, 2) for value in values]


def test_round_2dp_normalizes_negative_zero_and_nulls_nonfinite_values(apply):
    zero, near_tie, *rest = apply(
        numbers.round_2dp, [-0.001, math.nextafter(-0.005, 0), NAN, INF, None]
    )
    assert (repr(zero), repr(near_tie), rest) == ("0.0", "0.0", [None, None, None])


def test_floor_minute_handles_pre_epoch_and_boundary_times(apply):
    times = [
        T0 + 59.999,
        math.nextafter(T0, 0),
        -0.001,
        9223372036.0,
        9223372037.0,
        NAN,
        -INF,
    ]
    expected = [FIRST_MINUTE, FIRST_MINUTE - 1, -1, 153722867, None, None, None]
    assert apply(clock.floor_minute, times) == expected


def test_missing_times_are_neither_usable_nor_bad(apply):
    times = [0.0, NAN, INF, 1.7e12]
    assert apply(clock.is_usable_time, times) == [True, False, False, False]
    assert apply(clock.is_bad_time, times) == [False, False, True, True]


def test_epoch_to_timestamp_preserves_fractional_seconds(apply):
    expected = datetime(2024, 1, 1, 0, 58, 1, 123000, UTC)
    assert apply(clock.epoch_to_timestamp, [T0 + 1.123, NAN, 1e18]) == [
        expected,
        None,
        None,
    ]


def test_time_labels_use_utc_during_session_time_zone_dst_gap(apply):
    minutes = [
        FIRST_MINUTE,
        int(datetime(2024, 3, 10, 2, 30, tzinfo=UTC).timestamp()) // 60,
    ]
    assert apply(clock.iso_minute, minutes) == [
        "2024-01-01T00:58:00Z",
        "2024-03-10T02:30:00Z",
    ]
    assert apply(
        lambda minute: F.array(*clock.format_hour_labels(minute)), minutes
    ) == [
        ["2024-01-01T00:00:00Z", "20240101-000000"],
        ["2024-03-10T02:00:00Z", "20240310-020000"],
    ]


def test_non_iana_time_zones_fall_back_to_utc(apply):
    valid_zones = ["Asia/Kolkata", "EST", "Etc/GMT+5", "Japan"]
    invalid_zones = ["local time", "Mars/Olympus", "+05:00", "GMT+1", "PST", "", None]
    assert apply(clock.zone_or_utc, valid_zones + invalid_zones) == valid_zones + [
        "UTC"
    ] * len(invalid_zones)


def test_id_resolution_preserves_type_artifacts_and_applies_defaults(apply):
    kinds = ["str", "bytes", "float64", "other", "missing", "str"]
    texts = ["4711", "b'4711'", "4711.0", "4711", None, None]
    assert apply(identity.resolve_pin, kinds, texts) == [
        *texts[:3],
        *["InvalidPIN"] * 3,
    ]
    assert apply(identity.resolve_device_id, ["42", "", None]) == ["42", "", "unknown"]


def test_plain_pin_strips_at_most_one_type_artifact(apply):
    texts = [" 7 ", "b'7'", "7.0", "b'7.0'", "7.0.0", "b'", "\t7", None]
    assert apply(identity.plain_pin, texts) == [
        "7",
        "7",
        "7",
        "7.0",
        "7.0",
        "b'",
        "\t7",
        None,
    ]


def test_matches_file_extensions_by_layout(apply):
    names = ["a.h5", "B.HDF5", "c.hdf5", "d.txt", "e.h5\n", "fh5"]
    assert apply(paths.is_grouped_path, names) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]
    assert apply(paths.is_flat_path, names) == [False, False, True, False, False, False]


@few_examples
@given(st.lists(st.text("./a \n \x1f\x85", max_size=8), min_size=50))
def test_stem_and_strip_whitespace_match_python(apply, names):
    expected = [
        posixpath.splitext(posixpath.basename(name.strip()))[0] for name in names
    ]
    assert (
        apply(lambda name: paths.stem(paths.strip_whitespace(name)), names) == expected
    )


def test_parses_upload_paths(apply):
    run_time = datetime(2024, 1, 2, 4, 4, 5, tzinfo=timezone(timedelta(hours=1)))
    uploads = [
        "/up/ab12/u1/raw/site:dev:4711/rec.01.h5\n",
        "/a/b/c/d.h5",
        "a/b/c/rec.h5",
    ]
    assert apply(
        lambda path: F.array(*paths.parse_upload_path(path, run_time)), uploads
    ) == [
        ["u1", "4711", "ab12-u1-site-dev-4711_rec.01.json"],
        ["a", "c", "-a-c_d.json"],
        [None, "InvalidPINfolder", "20240102_030405_rec.json"],
    ]


def test_builds_output_paths(apply):
    minutes = [FIRST_MINUTE] * 2
    grouped = apply(
        paths.grouped_output_path, ["out/day.json", "d"], ["4711", ""], minutes
    )
    assert grouped == ["out/4711_20240101-000000_day.json", "_20240101-000000_d"]
    inputs = ["in/a.hdf5.b.hdf5", "c.HDF5", "d.hdf5"]
    flat = apply(paths.flat_output_path, inputs, ["out", "o/", ""])
    assert flat == ["out/a.json.b.json", "o/c.HDF5", "d.json"]


def test_detects_unsafe_output_paths(apply):
    unsafe = ["/a", "../a", "a/../b", "a/..", "a/", ""]
    safe = ["a", "a..b/..c", "./a", "a/..\n"]
    assert apply(paths.is_unsafe_output, unsafe + safe) == [True] * 6 + [False] * 4


@few_examples
@given(st.lists(st.text(), min_size=50))
def test_json_string_round_trips_with_minimal_escaping(apply, texts):
    quoted = apply(json_text.json_string, texts)
    assert [json.loads(text) for text in quoted] == texts
    assert [len(text) for text in quoted] == [
        len(json.dumps(t, ensure_ascii=False)) for t in texts
    ]


@few_examples
@given(st.lists(st.text(), min_size=50))
def test_json_ascii_string_matches_json_dumps(apply, texts):
    texts = [*texts, "".join(map(chr, range(300))), "😀"]
    assert apply(json_text.json_ascii_string, texts) == [
        json.dumps(text) for text in texts
    ]


def test_json_decimal_avoids_scientific_notation(apply):
    values = [n / 100 for n in range(-3000, 3000)] + [9999999.99, 1e7, 123456789012.34]
    expected = [f"{Decimal(repr(value)):f}" for value in values]
    assert apply(json_text.json_decimal, [*values, 1e16, None]) == [
        *expected,
        "10000000000000000.0",
        "null",
    ]
