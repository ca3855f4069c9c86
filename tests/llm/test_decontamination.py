import hashlib
import random
import re

import pytest

from pulsefold.llm import jobs
from pulsefold.llm.decontamination import find_benchmark_overlap, drop_contaminated
from tests.llm.corpora import (
    documents,
    sort_rows,
    collect_sorted,
    mask_to_spans,
    with_edge_case_rows,
    words,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def normalize_and_tokenize(text):
    return re.findall(
        r"[a-z0-9\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def brute_force_decontaminate(rows, items, window):
    for doc_id, text in rows:
        doc_tokens = normalize_and_tokenize(text)
        match_mask = [False] * len(doc_tokens)
        matched_ids = set()
        for item_id, item_tokens in (
            (item_id, normalize_and_tokenize(text)) for item_id, text in items
        ):
            n = min(window, len(item_tokens))
            ngrams = {
                tuple(item_tokens[i : i + n])
                for i in range(len(item_tokens) - n + 1)
                if item_tokens
            }
            for i in range(len(doc_tokens)):
                if tuple(doc_tokens[i : i + n]) in ngrams:
                    match_mask[i : i + n] = [True] * n
                    matched_ids.add(item_id)
        yield doc_id, len(doc_tokens), sum(match_mask), mask_to_spans(
            match_mask
        ), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    ("window", "gram", "vocabulary"), [(10, 5, 300), (7, 2, 1), (4, 9, 2)]
)
def test_winnowing_matches_brute_force(spark, window, gram, vocabulary):
    rng = random.Random(window)
    tokenized_items = [
        words(rng, length, vocabulary) for length in (1, 3, 6, 9, 10, 11, 25, 40)
    ]
    items = [
        (item_id, " ".join(item_tokens))
        for item_id, item_tokens in enumerate(tokenized_items)
    ]
    items += [items[5], (20, items[6][1]), (None, "no id here"), (21, None), (22, "?!")]
    texts = ["No, ID: here.", " ".join(words(rng, 20_000, vocabulary)), items[4][1]]
    for item_tokens in tokenized_items * 12:
        start = rng.randrange(len(item_tokens)) // 3
        excerpt = item_tokens[start : start + rng.randrange(6, 16)]
        padding = (words(rng, rng.randrange(12), vocabulary) for _ in range(2))
        texts.append(
            rng.choice([" ", ", ", "\n"]).join(
                [*next(padding), *excerpt, *next(padding)]
            )
        )
    rows = with_edge_case_rows(texts, rng)

    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    result = find_benchmark_overlap(documents(spark, rows), benchmark, window, gram)
    assert collect_sorted(result) == sort_rows(
        brute_force_decontaminate(rows, items, window)
    )


def test_contamination_job_sorts_item_ids_as_strings(spark):
    tables = {
        "documents": documents(spark, [(1, "x Red-fox y"), (2, "clean")]),
        "benchmark": spark.createDataFrame(
            [(9, "red fox"), (10, "FOX")], BENCHMARK_SCHEMA
        ),
    }
    assert collect_sorted(jobs.benchmark_contamination(spark, tables)) == [
        (1, 4, 2, 2, hashlib.sha256(b"10,9").hexdigest(), True),
        (2, 1, 0, 0, hashlib.sha256(b"").hexdigest(), False),
    ]


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, [(1, "some text"), (None, None)])
    assert collect_sorted(
        drop_contaminated(docs, spark.createDataFrame([], BENCHMARK_SCHEMA))
    ) == collect_sorted(docs)


def test_repeated_passage_shared_by_many_items_avoids_join_explosion(spark):
    instruction = "read the question and pick the best of four answers "
    num_repeats = 30_000
    benchmark = spark.range(num_repeats).selectExpr(
        "id AS item_id", f"'{instruction}' AS text"
    )
    docs = documents(spark, [(1, instruction * num_repeats), (2, "clean")])
    # Joining every occurrence to every item would produce 900 million rows.
    assert collect_sorted(find_benchmark_overlap(docs, benchmark)) == [
        (
            1,
            10 * num_repeats,
            10 * num_repeats,
            [(0, 10 * num_repeats)],
            list(range(num_repeats)),
        ),
        (2, 1, 0, [], []),
    ]
