import random
from collections import Counter

import pytest

import corpus_pipeline
from pulsefold.llm.jobs import JOBS
from pulsefold.storage import store
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words


def make_input_tables(spark, rows, benchmark_items=(), labels=()):
    return {
        "documents": documents(spark, rows),
        "benchmark": spark.createDataFrame(
            list(enumerate(benchmark_items)), "item_id bigint, text string"
        ),
        "labels": spark.createDataFrame(list(labels), "doc_id bigint, toxic int"),
    }


def test_each_stage_removes_only_expected_documents(spark):
    rng = random.Random(9)
    texts = [" ".join(words(rng, 120, 200)) for _ in range(150)]
    toxic_ids = set(range(0, 150, 5))
    # "zonk" is a synthetic placeholder for an insult.
    texts = [
        f"zonk {text} zonk zonk" if i in toxic_ids else text
        for i, text in enumerate(texts)
    ]
    benchmark_item = " ".join(words(rng, 20))
    texts += [
        texts[1],
        texts[2] + " more",
        " ".join([*words(rng, 80), benchmark_item]),
        *EDGE_CASE_TEXTS,
    ]
    rows = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)]
    rows += [rows[3], (None, "no id and no source", None)]
    tables = make_input_tables(
        spark, rows, [benchmark_item], [(i, int(i in toxic_ids)) for i in range(140)]
    )

    docs, remaining_ids = tables["documents"], Counter(doc_id for doc_id, *_ in rows)
    *filters, (_, mix), (_, encode) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filters, [toxic_ids, {3, 150, 151}, {152}], strict=True
    ):
        docs, remaining_ids = store(
            stage(spark, docs, tables)
        ), remaining_ids - Counter(removed_ids)
        assert docs.dtypes == tables["documents"].dtypes
        assert Counter(row.doc_id for row in docs.collect()) == remaining_ids

    mixed = store(mix(spark, docs, tables))
    source_counts = dict(mixed.groupBy("source").count().collect())
    assert source_counts["a"] > 2 * source_counts["b"] > 3 * source_counts["c"]
    assert encode(spark, mixed, tables).count() == mixed.count()


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, job):
    assert job(spark, make_input_tables(spark, [])).collect() == []


@pytest.mark.parametrize("job", JOBS.values())
def test_all_null_rows_each_produce_one_output_row(spark, job):
    tables = make_input_tables(spark, [(None, None)] * 2, [None], [(None, None)])
    assert [row.doc_id for row in job(spark, tables).collect()] == [None, None]
