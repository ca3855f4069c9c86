"""Jobs that run the operators on a data folder's `documents`, `benchmark` and `labels` tables.

Some jobs return digests instead of text or token IDs, for auditing a run. Call the underlying
operators directly to get the full text.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.llm.corpus import read_text_table
from pulsefold.llm.decontamination import find_benchmark_overlap
from pulsefold.llm.jaccard_join import find_near_duplicate_groups
from pulsefold.llm.line_dedup import dedup_lines
from pulsefold.llm.mixing import build_mixing_plan, assign_cyclic_weights
from pulsefold.llm.substring_dedup import remove_repeated_passages
from pulsefold.llm.suffix_dedup import remove_repeated_bytes
from pulsefold.llm.surrogates import replace_personal_data
from pulsefold.llm.token_shards import read_documents, write_shards
from pulsefold.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from pulsefold.sources.tables import Tables
from pulsefold.storage import resolve_output_folder

# Mixing weights, assigned to sources in round-robin order.
SOURCE_WEIGHTS = (5, 2, 1)

# Default tokenizer file, in the directory given by the TOKENIZER_DIR environment variable.
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

SECRET_CONFIG_KEY = "spark.pulsefold.surrogates.secret"


def benchmark_contamination(spark: SparkSession, data: Tables) -> DataFrame:
    """Report each document's matched word count and benchmark items, using 10-word windows."""
    docs, benchmark = (
        read_text_table(spark, data, name) for name in ("documents", "benchmark")
    )
    item_ids_sql = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return find_benchmark_overlap(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        *alias_columns(
            n_items="bigint(size(item_ids))",
            items_sha256=f"sha2({item_ids_sql}, 256)",
            contaminated="n_hit > 0",
        ),
    )


def surrogate_texts(spark: SparkSession, data: Tables) -> DataFrame:
    """Replace the personal data in each document with surrogates.

    The key is read from `spark.pulsefold.surrogates.secret`. The default key is public and suitable
    for testing only: anyone could check a guessed original value against its surrogate.
    """
    secret = spark.conf.get(SECRET_CONFIG_KEY, "public trial key")
    return replace_personal_data(read_text_table(spark, data, "documents"), secret)


def repeated_passages(spark: SparkSession, data: Tables) -> DataFrame:
    """Remove duplicate passages of at least 35 words and report per-document statistics."""
    deduplicated = remove_repeated_passages(
        read_text_table(spark, data, "documents"), min_words=35
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def near_duplicates(spark: SparkSession, data: Tables) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    docs = read_text_table(spark, data, "documents")
    return find_near_duplicate_groups(docs, shingle=4, threshold=0.85)


def deduplicated_lines(spark: SparkSession, data: Tables) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from each document."""
    return dedup_lines(read_text_table(spark, data, "documents"), max_edits=2)


def source_mix(spark: SparkSession, data: Tables) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mix, capped at three copies."""
    docs = read_text_table(spark, data, "documents")
    return build_mixing_plan(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_copies=3
    )


def token_shards(
    spark: SparkSession,
    data: Tables,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token shards, then read them back to report each document's offset and checksum."""
    shard_dir = resolve_output_folder(spark, output_dir)
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_shards(
        read_text_table(spark, data, "documents"),
        shard_dir,
        tokenizer_file,
        EOS_TOKEN_ID,
    )
    tokenized_docs = read_documents(spark, shard_dir)
    return tokenized_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def repeated_bytes(spark: SparkSession, data: Tables) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and report per-document statistics."""
    deduplicated = remove_repeated_bytes(
        read_text_table(spark, data, "documents"), min_bytes=200
    )
    audit_cols = alias_columns(
        n_spans="bigint(size(spans))", kept_sha256="sha2(kept, 256)"
    )
    return deduplicated.select("doc_id", "n_bytes", "n_removed", *audit_cols)


def toxicity_scores(spark: SparkSession, data: Tables) -> DataFrame:
    """Return each document's toxicity score, toxic passages and holdout flag."""
    docs = read_text_table(spark, data, "documents")
    return score_toxicity(docs, toxicity_model(spark, data)).select(
        "doc_id",
        *alias_columns(
            held_out=_is_held_out(), score="score", predicted="int(score >= 0.5)"
        ),
        "passages",
    )


def toxicity_model(spark: SparkSession, data: Tables) -> ToxicityModel:
    """Fit a toxicity model on 80% of the labels, holding out the rest for evaluation."""
    docs, labels = (
        read_text_table(spark, data, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return F.expr("crc32(binary(string(doc_id))) % 5 <=> 0")


JOBS = {
    job.__name__: job
    for job in (
        benchmark_contamination,
        surrogate_texts,
        repeated_passages,
        near_duplicates,
        deduplicated_lines,
        source_mix,
        token_shards,
        repeated_bytes,
        toxicity_scores,
    )
}
