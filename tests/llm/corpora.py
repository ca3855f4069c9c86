"""Small synthetic corpora with duplicates, shared passages and edge-case rows."""

import hashlib
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# These names deliberately collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "words",
    "size",
    "line",
    "count",
    "start",
    "copies",
    "score",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünïcödé 漢字 🙂 text\u00a0with\u2003other\x1fspaces",
    "\x00",
]

Document = tuple[int | None, str | None]


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples.

    Adds `CONFLICTING_COLUMNS` to check that operators handle column name collisions.
    """
    extra_ddl = ", ".join(f"`{name}` int" for name in CONFLICTING_COLUMNS)
    padded_rows = [
        (*(*row, None)[:3], *range(len(CONFLICTING_COLUMNS))) for row in rows
    ]
    schema = f"doc_id bigint, text string, source string, {extra_ddl}"
    return spark.createDataFrame(padded_rows, schema).repartition(partitions).cache()


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"{rng.choice('wWéж')}{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random,
    original: Sequence[str],
    num_edits: int,
    word_pool: Sequence[str],
) -> list:
    """Return a copy with `num_edits` random insertions, deletions or replacements from `word_pool`."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = rng.choices(
            word_pool, k=rng.randrange(2)
        )
    return edited


def make_repetitive_corpus(seed: int) -> list[Document]:
    """Generate exact and near duplicates, passages at varied offsets, periodic text and edge cases."""
    rng = random.Random(seed)
    passage, texts = words(rng, 60), []
    for _ in range(12):
        original = words(rng, rng.randrange(20, 200))
        texts += [
            apply_random_edits(rng, original, num_edits, words(rng, 9))
            for num_edits in (0, 0, 1, 2, 3, 6)
        ]
    for length in range(1, 60):
        start = rng.randrange(61 - length)
        excerpt = passage[start : start + length]
        texts.append(words(rng, rng.randrange(40)) + excerpt + words(rng, 3))
    texts += [
        ["ab"] * 900,
        ["x", "y", "z"] * 13,
        words(rng, 400, vocabulary=1),
        words(rng, 20_000),
    ]
    joined = [
        "".join(word + rng.choice("     \n\t") for word in text) for text in texts[::2]
    ]
    joined += map(" ".join, texts[1::2])
    return with_edge_case_rows([*joined, *joined[:3]], rng)


def with_edge_case_rows(texts: Sequence[str], rng: random.Random) -> list[Document]:
    """Assign random IDs to `texts` and `EDGE_CASE_TEXTS`.

    Also appends a duplicate row, a row with a duplicate ID and two rows with null IDs.
    """
    texts = [*texts, *EDGE_CASE_TEXTS]
    rows = list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))
    extra_texts = [" ".join(words(rng, 50)) for _ in range(3)]
    return [
        *rows,
        rows[5],
        (rows[6][0], extra_texts[0]),
        (None, extra_texts[1]),
        (None, extra_texts[2]),
    ]


def sort_by_key(rows: Sequence[Document]) -> list[Document]:
    def sort_key(row: Document) -> tuple:
        return row[0] is None, row[0], hashlib.md5((row[1] or "").encode()).hexdigest()

    return sorted(rows, key=sort_key)


def mask_to_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    padded = [False, *mask, False]
    boundaries = [i for i in range(len(mask) + 1) if padded[i] != padded[i + 1]]
    return list(zip(boundaries[::2], boundaries[1::2]))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as nested tuples and lists, sorted with `sort_rows`."""

    def to_builtin(value):
        if isinstance(value, tuple):
            return tuple(map(to_builtin, value))
        return list(map(to_builtin, value)) if isinstance(value, list) else value

    return sort_rows(map(to_builtin, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
