import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pulsefold.llm import jobs
from pulsefold.llm.token_shards import (
    count_tokens,
    find_token,
    read_documents,
    lookup_tokens,
    write_shards,
)
from pulsefold.llm.tokenizing import Encoder
from pulsefold.llm.wavelet_matrix import WaveletMatrix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    collect_sorted,
    words,
)

FRAGMENTS = [
    *"  \n\n\t\r,..'!aZ9éж×漢🙂\u00a0\u0085\u2003\u3000\x1f\x00",
    *("the", "'s", "'ll", "<|endoftext|>", "..."),
]
TOKENS = st.sampled_from([0, 1, 2, 77, 70_000]) | st.integers(0, 600)


@settings(deadline=None)
@given(st.lists(TOKENS, max_size=400), st.data())
def test_wavelet_matrix_queries_match_plain_sequence(values, data):
    tokens = np.array(values, np.uint32)
    matrix = WaveletMatrix.of(tokens)
    assert matrix.tokens().tolist() == values
    assert matrix.access(np.arange(len(values))).tolist() == values
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    for token in {0, 3, 77, 99_999, *values[:3]}:
        assert matrix.count(token, start, end) == values[start:end].count(token)
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )


@pytest.mark.parametrize("size", [64, 256, 65_536])
def test_wavelet_matrix_round_trips_at_word_and_alphabet_size_boundaries(size):
    tokens = np.random.default_rng(0).permutation(size).astype(np.uint32)
    matrix = WaveletMatrix.of(tokens)
    assert (matrix.tokens() == tokens).all()
    assert matrix.occurrences(tokens[-1]).tolist() == [size - 1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(spark, tokenizer_file, name):
    path = os.path.join(os.path.dirname(tokenizer_file), name)
    rng = random.Random(4)
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(spark, path)
    for size in (0, 1, 3000, 3000):
        texts = [
            "",
            *(
                "".join(rng.choices(FRAGMENTS, k=rng.randrange(14)))
                for _ in range(size)
            ),
        ]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


@pytest.fixture(scope="module")
def written(spark, tokenizer_file, tmp_path_factory):
    """Write several shards and return their directory and the expected (doc_id, tokens) in order."""
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words(rng, rng.randrange(200))) for _ in range(80)),
    ]
    rows = [(7 * i - 30, text) for i, text in enumerate([*texts, "long " * 700_000])]
    rows += [(10**6, "twice"), (10**6, "twice"), (None, "no id")]
    shard_dir = str(tmp_path_factory.mktemp("shards"))
    write_shards(
        documents(spark, rows), shard_dir, tokenizer_file, end_id=2, shard_tokens=1000
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return shard_dir, [
        (doc_id, [*tokenizer.encode(text or "").ids, 2]) for doc_id, text in rows
    ]


def test_documents_round_trip_in_order(spark, written):
    shard_dir, expected = written
    stored = sorted(
        read_documents(spark, shard_dir).collect(), key=lambda row: row.start
    )
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored
    ] == expected
    assert [row.start + row.n_tokens for row in stored[:-1]] == [
        row.start for row in stored[1:]
    ]
    assert stored[0].start == 0
    assert len({row.shard for row in stored}) > 1


def test_count_find_and_lookup_tokens_in_shards(spark, written):
    shard_dir, expected = written
    token_rows = [
        (doc_id, *indexed_token)
        for doc_id, ids in expected
        for indexed_token in enumerate(ids)
    ]
    end_tokens = [
        (pos, doc_id, offset)
        for pos, (doc_id, offset, token) in enumerate(token_rows)
        if token == 2
    ]
    assert collect_sorted(find_token(spark, shard_dir, 2)) == sort_rows(end_tokens)
    assert collect_sorted(count_tokens(spark, shard_dir, [2, 60_000])) == [
        (2, len(end_tokens)),
        (60_000, 0),
    ]

    valid_positions = [0, 5, 4321, len(token_rows) - 1]
    queries = spark.createDataFrame(
        [(pos,) for pos in [*valid_positions, 5, -1, len(token_rows)]], "position long"
    )
    assert collect_sorted(lookup_tokens(queries, shard_dir)) == sort_rows(
        (pos, token_rows[pos][2]) for pos in valid_positions
    )


def test_completed_shards_are_not_overwritten(spark, written, tokenizer_file):
    with pytest.raises(FileExistsError):
        write_shards(
            documents(spark, [(1, "new")]), written[0], tokenizer_file, end_id=2
        )


def test_job_reports_checksums_of_stored_tokens(spark):
    report = jobs.token_shards(
        spark, {"documents": documents(spark, [(5, "Hello"), (3, None)])}
    )
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in ([2], [15496, 2])]
    assert collect_sorted(report.drop("shard")) == [
        (3, 0, 1, checksums[0]),
        (5, 1, 2, checksums[1]),
    ]
