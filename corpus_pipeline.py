"""Training corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage consumes the previous stage's output and reads any other tables from the data
directory. All stages except the last return input rows unmodified. Null and empty texts pass all
three filters and are encoded as a single end-of-text token. Duplicate rows that contain words are
reduced to one row.
"""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.llm import jobs
from pulsefold.llm.corpus import read_text_table
from pulsefold.llm.decontamination import drop_contaminated
from pulsefold.llm.jaccard_join import drop_near_duplicates
from pulsefold.llm.mixing import mix_sources, assign_cyclic_weights
from pulsefold.llm.toxicity import drop_toxic
from pulsefold.sources.tables import Tables
from pulsefold.storage import scratch_tables, store


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: Tables) -> DataFrame:
    """Drop likely toxic documents using a model trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: Tables
) -> DataFrame:
    """Keep the lowest `doc_id` per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, shingle=5, threshold=0.8)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: Tables
) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item."""
    return drop_contaminated(
        docs, read_text_table(spark, sf_dir, "benchmark"), window=10
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: Tables) -> DataFrame:
    """Resample sources to their target weights, with at most three copies of each document."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS), max_copies=3
    )


def tokenized(
    spark: SparkSession, docs: DataFrame, sf_dir: Tables, output_dir: str | None = None
) -> DataFrame:
    """Write every row, including copies, to token shards and return each row's location."""
    return jobs.token_shards(spark, {"documents": docs}, output_dir)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed),
    ("token_shards", tokenized),
]


def run(
    spark: SparkSession, sf_dir: Tables, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet.

    Shards are written to `output_dir`, or by default to a new directory under
    `spark.checkpoint.dir`.
    """
    docs = read_text_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as write_scratch:
        for _, stage in upstream_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir, output_dir))
