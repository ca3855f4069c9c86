"""Pseudonymize personal data (PII) with realistic surrogates derived from a secret key."""

from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.llm.corpus import (
    semi_join_keys,
    assign_document_keys,
    anti_join_keys,
    with_findings,
)
from pulsefold.llm.entities import (
    draw,
    build_given_name_surrogates,
    build_mention_pattern,
    parse_mention,
    match_original_format,
)
from pulsefold.operators.groups import first_per_group
from pulsefold.storage import Store, scratch_tables, store

# Entities that still lack a surrogate get four times as many attempts in each round.
_MAX_ROUNDS = 7

_ENTITY_KEY = ["kind", "identity"]


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace names, e-mail and IP addresses, phone, card and account numbers, and credentials.

    A surrogate preserves the original's format, script, capitalization, check digit validity and,
    for names, gender. Each entity maps to one surrogate across the corpus regardless of spelling,
    and a surname is also replaced where it appears on its own in the same document. Surrogates are
    unique per entity and never match a real value in the corpus, except that given names are
    permuted among themselves.

    The same `secret` produces the same surrogates, unless new data causes a collision. Keys derived
    from the secret appear in Spark query plans, so treat the event logs as sensitive too.

    Returns `doc_id`, `text`, `n_replaced` and the `kinds` replaced. Texts without mentions are
    unchanged, and null texts become empty strings. Duplicate rows produce identical results.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    corpus = assign_document_keys(docs)
    pattern = build_mention_pattern(F.col("text"))
    with scratch_tables(docs.sparkSession) as scratch:
        matches = F.posexplode(F.regexp_extract_all("text", pattern, 0)).alias(
            "number", "mention"
        )
        mentions = scratch(
            corpus.select("key", matches).select(
                "key", "number", F.inline(F.array(parse_mention(F.col("mention"))))
            )
        )
        surrogates = _assign_surrogates(
            scratch(mentions.select(*_ENTITY_KEY).distinct()), secret, scratch
        )
        formatted = match_original_format(
            F.col("surrogate"), F.col("kind"), F.col("value")
        )
        replacement = F.struct("number", F.concat("lead", formatted).alias("text"))
        changes = store(
            mentions.join(surrogates, _ENTITY_KEY)
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_list(replacement)).text.alias("replacements"),
                F.sort_array(F.collect_set("kind")).alias("kinds"),
            )
        )
    interleaved = F.zip_with(
        F.split("text", pattern),
        "replacements",
        lambda prefix, surrogate: F.concat_ws("", prefix, surrogate),
    )
    changed_keys = changes.select("key")
    changed_docs = with_findings(semi_join_keys(corpus, changed_keys), changes).select(
        "doc_id",
        *alias_columns(
            text=F.array_join(interleaved, ""), n_replaced="bigint(size(replacements))"
        ),
        "kinds",
    )
    return changed_docs.union(
        anti_join_keys(corpus, changed_keys).selectExpr(
            "doc_id", "text", "0L", "array()"
        )
    )


def _assign_surrogates(entities: DataFrame, secret: str, scratch: Store) -> DataFrame:
    """Assign each entity its first candidate `surrogate` that is neither a real value nor in use."""
    given_name_map = F.create_map(
        *map(F.lit, chain(*build_given_name_surrogates(secret).items()))
    )
    is_given_name = F.col("kind") == "given_name"
    assignments = [
        entities.filter(is_given_name).withColumn(
            "surrogate", given_name_map[F.col("identity")]
        )
    ]
    used_values = entities.toDF("kind", "surrogate")
    pending = entities.filter(~is_given_name)
    candidate_col = draw(
        F.col("kind"), F.col("identity"), F.col("attempt"), secret
    ).alias("surrogate")
    for round_index in range(_MAX_ROUNDS):
        attempts = F.sequence(F.lit(4**round_index // 4), F.lit(4**round_index - 1))
        candidates = scratch(
            pending.withColumn("attempt", F.explode(attempts)).select(
                "*", candidate_col
            )
        )
        available = candidates.join(used_values, ["kind", "surrogate"], "left_anti")
        first_available = first_per_group(available, _ENTITY_KEY, ["attempt"])
        assigned = scratch(
            first_per_group(first_available, ["kind", "surrogate"], ["identity"]).drop(
                "attempt"
            )
        )
        assignments.append(assigned)
        pending = scratch(pending.join(assigned, _ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
        used_values = used_values.union(assigned.select("kind", "surrogate"))
    raise RuntimeError(
        f"Too few unused values are left to replace every {pending.first().kind}"
    )
