"""Check that operators that partition large groups match their unpartitioned equivalents."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.operators.components import connected_components
from pulsefold.operators.intervals import (
    merge_in_blocks,
    minute_runs,
    points_in_intervals,
)
from pulsefold.operators.ordered import (
    with_row_window,
    with_range_window,
    with_exclusive_prefix_sum,
)
from pulsefold.operators.quantiles import aggregate_with_quantiles
from tests.support.results import collect_tuples


def series_window():
    return Window.partitionBy("k").orderBy("t")


@pytest.fixture(scope="module")
def points() -> list[tuple[int, int]]:
    """Return (key, time) pairs for single-point, sparse (with empty blocks) and dense series."""
    rng = random.Random(1)
    group_sizes = (1, 2, 5, 40, 300)
    return sorted((k, t) for k in group_sizes for t in rng.sample(range(-200, 200), k))


@pytest.fixture(scope="module")
def series(spark, points):
    return spark.createDataFrame(points, "k int, t bigint")


@pytest.mark.parametrize("block_width", [1, 7, 1000])
def test_row_window_spans_block_boundaries(series, block_width):
    def build_columns(window):
        return {
            f"at_{2 + offset}": F.lead("t", offset).over(window)
            for offset in range(-2, 3)
        }

    result_df = with_row_window(
        series, ["k"], ["t"], build_columns, block_width=block_width, reach=2
    )
    assert collect_tuples(result_df) == collect_tuples(
        series.withColumns(build_columns(series_window()))
    )


@pytest.mark.parametrize("block_width", [3, 10, 50])
def test_range_window_spans_block_boundaries(series, block_width):
    def build_columns(window):
        return {"near": F.collect_list("t").over(window.rangeBetween(-10, 4))}

    result_df = with_range_window(
        series, ["k"], "t", build_columns, block_width=block_width, back=10, ahead=4
    )
    assert collect_tuples(result_df) == collect_tuples(
        series.withColumns(build_columns(series_window()))
    )


@pytest.mark.parametrize("block_width", [2, 20])
def test_intervals_merge_across_blocks(series, points, block_width):
    expected = []
    for k, t in points:
        extends_previous = (
            expected and expected[-1][0] == k and t - expected[-1][2] <= 3
        )
        _, start, _, count = expected.pop() if extends_previous else (k, t, t, 0)
        expected.append((k, start, t, count + 1))

    intervals_df = series.selectExpr("k", "t AS start", "t AS end", "1 AS n")
    assert (
        collect_tuples(
            merge_in_blocks(intervals_df, ["k"], 3, {"n": F.sum}, block_width)
        )
        == expected
    )


def test_minute_runs_can_span_weeks(spark):
    minutes_df = spark.range(-5, 40_000).selectExpr("1 AS k", "id AS epoch_minute")
    runs_df = minute_runs(minutes_df.filter("epoch_minute != 30000"), ["k"])
    assert collect_tuples(runs_df) == [
        (1, -5, 29_999, 30_005),
        (1, 30_001, 39_999, 9999),
    ]


def test_range_join_emits_each_match_once(spark, series, points):
    intervals = [(300, -35, 20), (300, 0, 0), (300, 10, 90), (40, -200, 200), (7, 0, 3)]
    intervals_df = spark.createDataFrame(intervals, "k int, start bigint, end bigint")
    pairs = collect_tuples(
        points_in_intervals(intervals_df, series, ["k"], "t", block_width=10)
    )
    expected = [
        (k, start, end, t)
        for k, start, end in intervals
        for t in range(start, end + 1)
        if (k, t) in points
    ]
    assert [pair for pair in pairs if pair[-1] is not None] == sorted(expected)
    assert (7, 0, 3, None) in pairs


@pytest.mark.parametrize("group_limit", [2, 10_000], ids=["searched", "sorted"])
def test_quantiles_are_exact(spark, group_limit):
    rng = random.Random(2)
    groups = {
        "single": [3.0],
        "pair": [1.0, 2.0],
        "equal": [0.1] * 9,
        "blank": [None] * 5,
        "ties": [*(float(rng.randrange(4)) for _ in range(100)), None],
        "outliers": [*(rng.gauss(9.8, 1e-6) for _ in range(1000)), 1e12, -1e3],
        "extremes": [-1.7e308, -0.0, 0.0, 5e-324, 1e-300, 1.0, 1.7e308],
    }
    rows = [(k, value) for k, values in groups.items() for value in values]
    quantiles = {"least": 0, "median": 0.5, "p95": 0.95}
    result_df = aggregate_with_quantiles(
        spark.createDataFrame(rows, "k string, v double"),
        ["k"],
        alias_columns(size="count(*)"),
        {name: ("v", q) for name, q in quantiles.items()},
        group_limit=group_limit,
    )
    actual = {k: stats for k, *stats in collect_tuples(result_df)}
    assert actual.pop("blank") == [5, None, None, None]
    for k in groups.keys() - {"blank"}:
        expected = np.quantile(
            [v for v in groups[k] if v is not None], list(quantiles.values())
        )
        assert actual[k] == pytest.approx([len(groups[k]), *expected], rel=1e-14, abs=0)


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(500, 600)),
        *[(301, 302), (302, 300), (300, 301), (301, 302), (400, 400), (401, None)],
    ]
    roots = dict(
        collect_tuples(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
    )
    assert roots == {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([301, 302], 300),
        **dict.fromkeys([*range(501, 600), 999], 500),
    }


def test_exclusive_prefix_sum_matches_window_sum(spark):
    input_df = spark.range(5000).selectExpr(
        "nullif(least(id % 10, 2), 1) AS k",
        "-id AS t",
        "CAST(id / 7 AS decimal(18, 12)) AS amount",
    )
    preceding_sum = F.sum("amount").over(
        series_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = input_df.withColumn("before", F.coalesce(preceding_sum, F.lit(0)))
    result_df = with_exclusive_prefix_sum(
        input_df, ["k"], ["t"], F.col("amount"), "before"
    )
    assert collect_tuples(result_df) == collect_tuples(expected_df)
