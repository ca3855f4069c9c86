import pytest

from pulsefold.llm.corpus import having_findings, assign_document_keys, with_findings
from pulsefold.storage import store
from tests.llm.corpora import documents, collect_sorted


@pytest.mark.parametrize(
    ("attach", "sizes"),
    [(with_findings, [(1, 100_000), (2, None)]), (having_findings, [(1, 100_000)])],
)
def test_highly_compressed_findings_are_not_broadcast(spark, capsys, attach, sizes):
    corpus = assign_document_keys(documents(spark, [(1, "marked"), (2, "clean")]))
    findings = store(
        spark.sql("SELECT 1L AS key, array_repeat(0, 100000) AS positions")
    )
    joined = attach(corpus, findings)

    joined.explain()
    assert "SortMergeJoin" in capsys.readouterr().out
    assert collect_sorted(joined.selectExpr("doc_id", "array_size(positions)")) == sizes
