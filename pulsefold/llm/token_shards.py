"""Store a tokenized corpus as shard files that support reads, token counts and search.

A shard holds whole documents: their ids, their lengths and one wavelet matrix of their tokens, as
a NumPy `.npz` archive in a checksummed Zstandard frame. The Parquet table `manifest` in the same
folder lists each shard with its offset in the corpus. It is written last and readers rely on it
exclusively, so orphaned files from failed or retried tasks are ignored.
"""

import io
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.llm.batches import slice_binary, counts_to_offsets, split_batches
from pulsefold.llm.tokenizing import Encoder
from pulsefold.llm.wavelet_matrix import WaveletMatrix
from pulsefold.operators.groups import spread
from pulsefold.operators.ordered import with_exclusive_prefix_sum
from pulsefold.storage import (
    list_committed_subfolders,
    make_folder,
    open_filesystem,
    qualify_path,
    store,
)

SHARD_TOKENS = 1 << 21

_MANIFEST = "manifest"
_WRITTEN_SHARDS_SCHEMA = "file string, n_docs bigint, n_tokens bigint"

# Bin size, in tokens, for the range join between positions and shards.
_CHUNK_SIZE = 1 << 20


@dataclass(frozen=True)
class Shard:
    doc_ids: pa.Array
    lengths: np.ndarray
    matrix: WaveletMatrix

    def save(self, uri: str) -> None:
        archive = io.BytesIO()
        np.savez(
            archive,
            doc_ids=self.doc_ids.fill_null(0).to_numpy(),
            lacks_id=self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            lengths=self.lengths,
            alphabet=self.matrix.alphabet,
            planes=self.matrix.planes,
        )
        filesystem, path = open_filesystem(uri)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as file:
            file.write(
                zstandard.ZstdCompressor(write_checksum=True).compress(
                    archive.getbuffer()
                )
            )
        filesystem.move(temp_path, path)

    @classmethod
    def load(cls, uri: str) -> Self:
        filesystem, path = open_filesystem(uri)
        with filesystem.open_input_file(path) as file:
            arrays = dict(np.load(io.BytesIO(zstandard.decompress(file.read()))))
        matrix = WaveletMatrix(
            int(arrays["lengths"].sum()), arrays["alphabet"], arrays["planes"]
        )
        return cls(
            pa.array(arrays["doc_ids"], mask=arrays["lacks_id"]),
            arrays["lengths"],
            matrix,
        )


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize all documents, append `end_id` to each, and write them in ascending `doc_id` order.

    A shard is closed soon after it reaches `shard_tokens`. A null or empty text produces only
    `end_id`. Rows with duplicate ids are all written, ordered by a hash of their text, and null ids
    sort last. Raises `FileExistsError` if the folder already contains a committed corpus.
    """
    spark = docs.sparkSession
    folder = make_folder(spark, folder)
    if _MANIFEST in list_committed_subfolders(spark, folder):
        raise FileExistsError(f"{folder} already holds token shards")
    encoder = Encoder(spark, tokenizer_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, shard in enumerate(
            _build_shards(batches, encoder, end_id, shard_tokens)
        ):
            filename = (
                f"{TaskContext.get().partitionId():08d}-{shard_index:06d}.wavelet"
            )
            shard.save(f"{folder}/{filename}")
            sizes = {"n_docs": len(shard.lengths), "n_tokens": shard.matrix.size}
            yield pa.RecordBatch.from_pylist([{"file": filename, **sizes}])

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    written_shards = store(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _WRITTEN_SHARDS_SCHEMA)
    )
    manifest = with_exclusive_prefix_sum(
        written_shards, [], ["file"], F.col("n_tokens"), "start"
    )
    manifest.write.parquet(f"{folder}/{_MANIFEST}")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's `doc_id`, `start` (token offset in the corpus) and `n_tokens`.

    `ids` holds its tokens as little-endian unsigned 32-bit integers, and `shard` is the file URI.
    """

    def decode_documents(shard: Shard, entry: dict) -> dict:
        offsets = counts_to_offsets(shard.lengths)
        return {
            "doc_id": shard.doc_ids,
            "start": entry["start"] + offsets[:-1],
            "n_tokens": shard.lengths,
            "ids": slice_binary(shard.matrix.tokens(), offsets),
            "shard": pa.repeat(entry["uri"], len(shard.lengths)),
        }

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary, shard string"
    return _query_shards(_manifest(spark, folder), decode_documents, schema)


def count_tokens(spark: SparkSession, folder: str, tokens: Sequence[int]) -> DataFrame:
    """Return the `count` of each `token`, using only rank queries."""
    unique_tokens = np.unique(np.array(tokens, np.int64))

    def count_in_shard(shard: Shard, _: dict) -> dict:
        return {
            "token": unique_tokens,
            "count": np.fromiter(map(shard.matrix.count, unique_tokens), np.int64),
        }

    shard_counts = _query_shards(
        _manifest(spark, folder), count_in_shard, "token bigint, count bigint"
    )
    return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))


def find_token(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """Return the corpus `position`, `doc_id` and document `offset` of each occurrence of a token."""

    def find_occurrences(shard: Shard, entry: dict) -> dict:
        positions = shard.matrix.occurrences(token)
        doc_offsets = counts_to_offsets(shard.lengths)
        rows = np.searchsorted(doc_offsets, positions, side="right") - 1
        return {
            "position": entry["start"] + positions,
            "doc_id": shard.doc_ids.take(rows),
            "offset": positions - doc_offsets[rows],
        }

    schema = "position bigint, doc_id bigint, offset bigint"
    return _query_shards(_manifest(spark, folder), find_occurrences, schema)


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the `token` at each distinct in-range `position`, reading only the matching shards."""
    bins_expr = (
        f"sequence(start div {_CHUNK_SIZE}, (start + n_tokens - 1) div {_CHUNK_SIZE})"
    )
    shard_bins = _manifest(positions.sparkSession, folder).withColumn(
        "stretch", F.explode(F.expr(bins_expr))
    )
    requests = (
        positions.selectExpr(
            "bigint(position) AS position", f"position div {_CHUNK_SIZE} AS stretch"
        )
        .join(shard_bins, "stretch")
        .filter("position >= start AND position < start + n_tokens")
        .groupBy("uri", "start")
        .agg(F.collect_set("position").alias("positions"))
    )

    def lookup_in_shard(shard: Shard, entry: dict) -> dict:
        requested_positions = np.array(entry["positions"])
        tokens = shard.matrix.access(requested_positions - entry["start"])
        return {"position": requested_positions, "token": tokens.astype(np.int64)}

    return _query_shards(requests, lookup_in_shard, "position bigint, token bigint")


def _build_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    def build_shard(parts: list[tuple]) -> Shard:
        doc_ids, lengths, tokens = zip(*parts)
        matrix = WaveletMatrix.of(np.concatenate(tokens))
        return Shard(pa.concat_arrays(doc_ids), np.concatenate(lengths), matrix)

    parts, n_tokens = [], 0
    for batch in split_batches(batches):
        ids, counts = encoder.encode(batch["text"])
        parts.append(
            (batch["doc_id"], counts + 1, np.insert(ids, np.cumsum(counts), end_id))
        )
        n_tokens += len(ids) + len(counts)
        if n_tokens >= shard_tokens:
            yield build_shard(parts)
            parts, n_tokens = [], 0
    if parts:
        yield build_shard(parts)


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    uri = F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "file")
    return spark.read.parquet(f"{folder}/{_MANIFEST}").withColumn("uri", uri)


def _query_shards(
    entries: DataFrame, query_fn: Callable[[Shard, dict], dict], schema: str
) -> DataFrame:
    """Load the shard at each entry's `uri` on an executor and return the `query_fn` results."""

    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield pa.record_batch(query_fn(Shard.load(entry["uri"]), entry))

    return spread(entries, "uri").mapInArrow(query_partition, schema)
