"""Encode texts with a `tokenizers` file, caching token ids to avoid re-encoding repeated words."""

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pulsefold.llm.batches import slice_binary, counts_to_offsets, flatten_bytes

# Per-worker cache limits: the number of pieces (about 150 bytes each) and the length of a piece.
_MAX_CACHED_PIECES = 1 << 18
_MAX_CACHED_PIECE_BYTES = 48

_PIECES_PER_CALL = 256


class Encoder:
    """Encodes text in Spark tasks to the same ids as the tokenizer, without adding special tokens.

    The file is read on the driver and broadcast to the workers. A plain byte-level tokenizer never
    merges across word boundaries, so texts are split there and each worker caches the ids of the
    pieces. Any other tokenizer encodes whole texts.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        token_byte_lengths = (
            _get_token_byte_lengths(tokenizer)
            if _is_plain_byte_level(tokenizer)
            else None
        )
        self._per_worker = spark.sparkContext.broadcast(
            (tokenizer, token_byte_lengths, {})
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        tokenizer, token_byte_lengths, cache = self._per_worker.value
        if token_byte_lengths is None:
            return _encode(tokenizer, texts.to_pylist())

        data, lengths = flatten_bytes(texts)
        split_points = _find_split_points(data, counts_to_offsets(lengths))
        pieces = slice_binary(data, split_points).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(cache.get, unique_pieces), object, len(unique_pieces))
        misses = np.flatnonzero(~encoded.astype(bool))
        new_entries = _encode_pieces(
            tokenizer, token_byte_lengths, unique_pieces[misses].tolist()
        )
        encoded[misses] = np.fromiter(
            map(new_entries.get, unique_pieces[misses]), object, len(misses)
        )
        if len(cache) < _MAX_CACHED_PIECES:
            cache.update(
                item
                for item in new_entries.items()
                if len(item[0]) <= _MAX_CACHED_PIECE_BYTES
            )

        ids, sizes = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        text_offsets = counts_to_offsets(sizes // 4)[
            np.searchsorted(split_points, counts_to_offsets(lengths))
        ]
        return ids.view(np.uint32), np.diff(text_offsets)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    config = json.loads(tokenizer.to_str())
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        config["normalizer"] is None
        and expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and not any(
            set(token["content"]) & set(" \n,.") for token in config["added_tokens"]
        )
    )


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, by id. The vocabulary uses one character per byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(added_token.content.encode())
    return lengths


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no token can span: before a space or newline that follows non-whitespace,
    and before a comma or period that follows a letter."""
    before, after = data[:-1], data[1:]
    is_non_space = (before > 0x20) & (before < 0x7F)
    is_non_space[1:] |= (data[:-2] >= 0xC3) & (
        data[:-2] <= 0xDF
    )  # U+00C0 to U+07FF has no whitespace
    is_letter = (before >= ord("a")) & (before <= ord("z"))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_non_space & ((after == ord(" ")) | (after == ord("\n")))
    is_split[1:-1] |= is_letter & ((after == ord(",")) | (after == ord(".")))
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
        map(len, ids), np.int64
    )


def _encode_pieces(
    tokenizer: Tokenizer, token_byte_lengths: np.ndarray, pieces: list[bytes]
) -> dict[bytes, bytes]:
    """Map pieces to ids. Pieces that the tokenizer will re-split are concatenated to save calls."""
    words, others = [], []
    for piece in pieces:
        (words if piece[0] in b" \n" and 0x20 < piece[-1] < 0x7F else others).append(
            piece
        )
    joined_words = (
        b"".join(words[start : start + _PIECES_PER_CALL])
        for start in range(0, len(words), _PIECES_PER_CALL)
    )
    ids, _ = _encode(tokenizer, [text.decode() for text in chain(joined_words, others)])
    ordered_pieces = words + others
    piece_offsets = counts_to_offsets(np.fromiter(map(len, ordered_pieces), np.int64))
    id_offsets = (
        np.searchsorted(counts_to_offsets(token_byte_lengths[ids]), piece_offsets)
        * ids.itemsize
    )
    id_bytes = ids.tobytes()
    return dict(
        zip(
            ordered_pieces,
            (id_bytes[start:end] for start, end in pairwise(id_offsets.tolist())),
        )
    )
