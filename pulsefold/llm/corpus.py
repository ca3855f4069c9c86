"""Helpers for reading text tables, assigning unique document keys and joining on those keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.operators.groups import broadcast_if_few
from pulsefold.sources.tables import Tables, table_path
from pulsefold.storage import store

# Maximum number of 8-byte keys to broadcast to avoid shuffling document text.
MAX_BROADCAST_KEYS = 1_000_000


def read_text_table(spark: SparkSession, data: Tables, name: str) -> DataFrame:
    """Read `documents`, `benchmark` or `labels` from a folder or a mapping of DataFrames."""
    return (
        data[name]
        if isinstance(data, Mapping)
        else spark.read.parquet(table_path(data, name))
    )


def assign_document_keys(docs: DataFrame) -> DataFrame:
    """Return each document's unique `key`, `doc_id`, non-null `text` and original `row` struct.

    Keys follow id order. If all ids are unique and non-null they are used as keys, and no text is
    shuffled. Otherwise surrogate keys are assigned once, ordered by id and then the text's MD5.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        rows = docs.selectExpr("bigint(doc_id) AS key", "struct(*) AS row")
    else:
        ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.md5("text"))
        rows = store(
            ordered.selectExpr(
                "monotonically_increasing_id() AS key", "struct(*) AS row"
            )
        )
    return rows.selectExpr(
        "key", "bigint(row.doc_id) AS doc_id", "coalesce(row.text, '') AS text", "row"
    )


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` with a match in `keys`, whose only column is the join key."""
    return df.join(
        broadcast_if_few(keys, MAX_BROADCAST_KEYS), keys.columns, "left_semi"
    )


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.join(
        broadcast_if_few(keys, MAX_BROADCAST_KEYS), keys.columns, "left_anti"
    )


def with_findings(corpus: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join the documents to `findings` on `key`.

    The merge hint stops Spark from broadcasting arrays whose size it underestimates from Parquet.
    """
    return corpus.select("key", "doc_id", "text").join(
        findings.hint("merge"), "key", "left"
    )


def having_findings(texts: DataFrame, findings: DataFrame) -> DataFrame:
    """Inner join `texts` to `findings`, semi-joining first to avoid shuffling unmatched texts."""
    return semi_join_keys(texts, findings.select("key")).join(
        findings.hint("merge"), "key"
    )


def exclude_documents(corpus: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the original rows of an `assign_document_keys` result, excluding `rejected` keys."""
    return anti_join_keys(corpus, rejected.select("key")).select("row.*")


def count_text_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
