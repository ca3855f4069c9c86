import math
import random
from collections import Counter

import pytest

from pulsefold.llm.mixing import mix_sources, build_mixing_plan, assign_cyclic_weights
from tests.llm.corpora import documents, collect_sorted


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    source_counts = {"B": 5, "a": 900, "b": 60, "é": 400, None: 300}
    texts = [
        ("w " * rng.randrange(1, 90), source)
        for source, n in source_counts.items()
        for _ in range(n)
    ]
    return [
        (doc_id, *row) for doc_id, row in enumerate([*texts, (None, "a"), ("", "z")])
    ]


def test_weights_cycle_over_sources_in_code_point_order(spark, rows):
    weights = assign_cyclic_weights(documents(spark, rows), (5, 2, 1))
    assert dict(weights.collect()) == {"B": 5, "a": 2, "b": 1, "z": 5, "é": 2, None: 1}


def test_shortfall_of_capped_source_is_redistributed(spark):
    docs = documents(
        spark, [(1, "w " * 10, "a"), (2, "w " * 150, "b"), (3, "w " * 840, "c")]
    )
    plan = build_mixing_plan(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    # Of 1,000 words, a is allocated 625 but capped at 30. Then b is allocated 647 but capped at 450.
    assert collect_sorted(plan.select("source", "target")) == [
        ("a", 30),
        ("b", 450),
        ("c", 520),
    ]


def test_plan_meets_source_targets_and_expected_copy_counts(spark, rows):
    docs = documents(spark, rows)
    plan = build_mixing_plan(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), draws=1
    ).collect()
    assert len(plan) == len(rows)
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan))
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        rate = target / max(source_rows[0].source_size, 1)
        assert (
            {row.copies for row in source_rows}
            <= {math.floor(rate), math.ceil(rate)}
            <= {0, 1, 2, 3}
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_mix_matches_plan_regardless_of_partitioning_and_varies_with_seed(spark, rows):
    weights = spark.createDataFrame(
        [("a", 1), (None, 1), ("unused", 9)], ["source", "weight"]
    )
    plan = build_mixing_plan(documents(spark, rows, partitions=1), weights)
    planned_copies = Counter({row.doc_id: row.copies for row in plan.collect()})
    docs = documents(spark, rows, partitions=7)
    mixed = mix_sources(docs, weights)
    assert mixed.columns == docs.columns
    assert {row.source for row in mixed.collect()} == {"a", None}
    assert Counter(row.doc_id for row in mixed.collect()) == planned_copies
    assert (
        Counter(row.doc_id for row in mix_sources(docs, weights, seed=1).collect())
        != planned_copies
    )


def test_duplicate_rows_and_null_ids_are_treated_as_separate_documents(spark):
    docs = documents(
        spark, [(1, "a b", "s"), (1, "a b", "s"), (None, "c", "s"), (None, None, "s")]
    )
    assert collect_sorted(
        mix_sources(docs, assign_cyclic_weights(docs, [1]))
    ) == collect_sorted(docs)


def test_sources_without_valid_weight_get_zero_copies(spark):
    docs = documents(
        spark, [(1, "w w w", "a"), (2, "w", "b"), (3, "w", "c"), (4, "w", "d")]
    )
    weight_rows = [
        ("a", 1.0),
        ("a", math.nan),
        ("b", math.nan),
        ("c", -1.0),
        ("d", None),
    ]
    plan = build_mixing_plan(
        docs, spark.createDataFrame(weight_rows, "source string, weight double")
    )
    assert collect_sorted(plan.select("source", "copies")) == [
        ("a", 2),
        ("b", 0),
        ("c", 0),
        ("d", 0),
    ]


@pytest.mark.parametrize(
    "options", [{"share": math.nan}, {"share": -1}, {"max_copies": 0}, {"draws": 0}]
)
def test_invalid_options_raise_value_error(spark, options):
    weights = spark.createDataFrame([("a", 1)], ["source", "weight"])
    with pytest.raises(ValueError):
        build_mixing_plan(documents(spark, [(1, "w", "a")]), weights, **options)
