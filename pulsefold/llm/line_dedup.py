"""Remove lines that are exact or near duplicates of an earlier line.

Based on Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins" (2011).
After k edits, at least one of a line's k + 1 segments is unchanged and its shift is bounded. Each
line is therefore indexed by its segments and length, and probes the index with the few substrings
that could be a segment of a line of the same length or up to k characters shorter.

Exact duplicates are collapsed first, and lines with no match in the index are pruned. Lines that
share a hot segment, such as templated lines, are not paired directly: the segment is removed and
the remainder is segmented again. Candidate pairs must also have compatible character and bigram
counts; two 64-bit parity signatures per line filter out most pairs that do not.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.columns import bind_once, alias_columns
from pulsefold.llm.corpus import (
    MAX_BROADCAST_KEYS,
    semi_join_keys,
    assign_document_keys,
    with_findings,
)
from pulsefold.llm.edit_distance import bounded_edit_distance
from pulsefold.operators.groups import broadcast_if_few, first_per_group
from pulsefold.storage import Store, scratch_tables, store

# Maximum number of lines per segment that a probe is compared with directly.
HOT_SEGMENT_THRESHOLD = 256

_HAS_CONTENT = r"line RLIKE r'\S'"


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    hot_threshold: int = HOT_SEGMENT_THRESHOLD,
) -> DataFrame:
    """Remove every line within `max_edits` edits of an earlier line in the corpus.

    Lines are split on line feeds and ordered by `doc_id`, then position. Matching runs against the
    input, so the earlier line may also be removed. Lines shorter than `min_length` code points
    require an exact match. Blank lines are always kept. `hot_threshold` affects performance only.

    Returns `doc_id`, `n_lines`, `n_removed`, `n_near` (removed lines with no earlier exact match)
    and the remaining `text`. A null or empty text counts as one blank line. Among duplicate rows,
    only one keeps its lines.
    """
    if min_length <= max_edits:
        raise ValueError("min_length must exceed max_edits")
    corpus = assign_document_keys(docs)
    with scratch_tables(docs.sparkSession) as scratch:
        lines = scratch(_get_first_occurrences(corpus))
        long_lines = lines.filter(F.col("length") >= min_length)
        near_duplicates = (
            find_similar_lines(long_lines, max_edits, hot_threshold, scratch)
            .selectExpr("greatest(a, b) AS place", "true AS near")
            .distinct()
        )
        line_numbers_by_doc = store(
            lines.selectExpr("place", "false AS near")
            .unionByName(near_duplicates)
            .groupBy("place.key")
            .agg(
                *alias_columns(
                    firsts="collect_list(place.number) FILTER (WHERE NOT near)",
                    echoes="collect_list(place.number) FILTER (WHERE near)",
                )
            )
        )
    blank_lines_sql = (
        f"transform(lines, (line, number) -> if({_HAS_CONTENT}, -1, number))"
    )
    unique_lines_sql = "coalesce(array_except(firsts, echoes), array())"
    return (
        with_findings(corpus, line_numbers_by_doc)
        .withColumn("lines", F.split("text", "\n"))
        .withColumn(
            "kept",
            F.expr(
                f"sort_array(concat({unique_lines_sql}, array_remove({blank_lines_sql}, -1)))"
            ),
        )
        .select(
            "doc_id",
            *alias_columns(
                n_lines="bigint(size(lines))",
                n_removed="bigint(size(lines) - size(kept))",
                n_near="bigint(coalesce(array_size(echoes), 0))",
                text=r"array_join(transform(kept, number -> lines[number]), '\n')",
            ),
        )
    )


def find_similar_lines(
    lines: DataFrame, max_edits: int, hot_threshold: int, scratch: Store
) -> DataFrame:
    """Return locations `a` and `b` and the edit `distance` of distinct lines within `max_edits`."""
    candidate_lines = semi_join_keys(
        lines, scratch(_find_candidate_line_ids(lines, max_edits))
    )
    candidates = scratch(
        candidate_lines.withColumn(
            "parities", bind_once(F.split("line", ""), _parity_signatures)
        )
    )
    distance = bounded_edit_distance(F.col("a_line"), F.col("b_line"), max_edits)
    return (
        _find_candidate_pairs(candidates, max_edits, hot_threshold, scratch)
        .join(
            candidates.selectExpr("line_id AS a_id", "place AS a", "line AS a_line"),
            "a_id",
        )
        .join(
            candidates.selectExpr("line_id AS b_id", "place AS b", "line AS b_line"),
            "b_id",
        )
        .select("a", "b", distance.alias("distance"))
        .filter("distance IS NOT NULL")
    )


def _get_first_occurrences(corpus: DataFrame) -> DataFrame:
    """Return each distinct non-blank `line` with its `line_id`, `length` and first `place`."""
    occurrences = (
        corpus.select(
            "key", F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .filter(_HAS_CONTENT)
        .withColumn("digest", F.xxhash64("line"))
    )
    return first_per_group(
        occurrences, ["digest", "line"], ["key", "number"]
    ).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "struct(key, number) AS place",
        "line",
        "length(line) AS length",
    )


def _find_candidate_line_ids(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `line_id` of every line on either side of a match in the segment index."""
    full_lines = lines.selectExpr("line_id", "0L AS scope", "line", "length")
    segments = _extract_segments(full_lines, _index_segment_specs(max_edits), max_edits)
    index = segments.groupBy("slot").agg(F.min("line_id").alias("other"))
    return (
        _extract_segments(full_lines, _probe_segment_specs(max_edits), max_edits)
        .join(index.hint("shuffle_hash"), "slot")
        .filter("line_id != other")
        .selectExpr("explode(array(line_id, other)) AS line_id")
        .distinct()
    )


def _parity_signatures(characters: Column) -> Column:
    """Build bitmasks of a line's count parities over 64 character buckets and 64 bigram buckets."""

    def parity_mask(buckets: Column) -> Column:
        def toggle_bit(mask: Column, bit: Column) -> Column:
            return mask.bitwiseXOR(F.call_function("shiftleft", F.expr("1L"), bit))

        return F.aggregate(buckets, F.expr("0L"), toggle_bit)

    bigrams = F.transform(
        characters, lambda char, i: F.hash(char, F.get(characters, i + 1))
    )
    return F.struct(
        *alias_columns(
            singles=parity_mask(F.transform(characters, F.ascii)),
            bigrams=parity_mask(bigrams),
        )
    )


def _find_candidate_pairs(
    lines: DataFrame, max_edits: int, hot_threshold: int, scratch: Store
) -> DataFrame:
    """Return line pairs (`a_id`, `b_id`) that share a segment at compatible positions."""
    # A substitution flips at most two character parity bits and four bigram parity bits. An
    # insertion or deletion flips at most one and three.
    parity_filter = f"""
        bit_count(singles ^ b.singles) + length - b.length <= {2 * max_edits}
        AND bit_count(bigrams ^ b.bigrams) + length - b.length <= {4 * max_edits}"""
    index_lines = probe_lines = lines.selectExpr(
        "line_id", "parities.*", "0L AS scope", "line", "length"
    )
    pair_dfs = []
    while True:
        segments = _extract_segments(
            index_lines, _index_segment_specs(max_edits), max_edits
        )
        probes = _extract_segments(
            probe_lines, _probe_segment_specs(max_edits), max_edits
        )
        slot_counts = (
            segments.filter(f"length - width > {max_edits}").groupBy("slot").count()
        )
        hot_slots = scratch(
            slot_counts.filter(F.col("count") > hot_threshold).select("slot")
        )
        cold_segments = segments.selectExpr(
            "slot", "struct(line_id, length, singles, bigrams) AS b"
        ).join(broadcast_if_few(hot_slots, MAX_BROADCAST_KEYS), "slot", "left_anti")
        pair_dfs.append(
            probes.join(cold_segments, "slot")
            .filter(f"(b.length < length OR b.line_id < line_id) AND {parity_filter}")
            .selectExpr("line_id AS a_id", "b.line_id AS b_id")
        )
        if hot_slots.isEmpty():
            return reduce(DataFrame.union, pair_dfs).distinct()
        index_lines = scratch(
            _remove_shared_segment(semi_join_keys(segments, hot_slots))
        )
        probe_lines = scratch(_remove_shared_segment(semi_join_keys(probes, hot_slots)))


def _index_segment_specs(max_edits: int) -> list[tuple[int, int, int]]:
    return [(0, segment, 0) for segment in range(max_edits + 1)]


def _probe_segment_specs(max_edits: int) -> list[tuple[int, int, int]]:
    """List the (length difference, segment, shift) probes for lines of equal or shorter length.

    The shifts are bounded because some unchanged segment is preceded by no more edits than
    segments, and is also followed by no more edits than segments.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _extract_segments(
    lines: DataFrame, specs: list[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """Explode lines into one row per valid spec, with its `start`, `width` and join key `slot`."""
    n_segments = max_edits + 1
    specs_sql = ", ".join(f"struct{spec}" for spec in specs)

    def boundary_sql(segment: str) -> str:
        return f"int(bigint(length - shorter) * ({segment}) div {n_segments})"

    substring_sql = "substr(line, start + 1, width)"
    return (
        lines.selectExpr(
            "*", f"inline(array({specs_sql})) AS (shorter, segment, shift)"
        )
        .selectExpr(
            "*",
            f"{boundary_sql('segment')} + shift AS start",
            f"{boundary_sql('segment + 1')} - {boundary_sql('segment')} AS width",
        )
        .filter(
            f"length - shorter >= {n_segments} AND start >= 0 AND start + width <= length"
        )
        .selectExpr(
            "*", f"xxhash64(scope, length - shorter, segment, {substring_sql}) AS slot"
        )
    )


def _remove_shared_segment(segments: DataFrame) -> DataFrame:
    """Remove the shared segment from each line, which does not increase their edit distance."""
    return segments.selectExpr(
        "line_id",
        "singles",
        "bigrams",
        "slot AS scope",
        "concat(left(line, start), substr(line, start + width + 1)) AS line",
        "length - width AS length",
    ).distinct()
