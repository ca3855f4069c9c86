"""Banded bit-parallel edit distance as a column expression.

Based on Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003).
A single machine word stores the vertical deltas of the 2k + 1 diagonals reachable within k edits.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsefold.functions.columns import bind_once, alias_columns

MAX_EDITS = 30


def bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds `max_edits`."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_EDITS}")
    distance = bind_once(
        _strip_common_affixes(left, right),
        lambda pair: _banded_edit_distance(pair.a, pair.b, max_edits),
    )
    return F.when(
        F.abs(F.length(left) - F.length(right)) <= max_edits,
        bind_once(distance, lambda edits: F.when(edits <= max_edits, edits)),
    )


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Return both strings as character arrays with their common prefix and suffix removed."""
    min_len = F.least(F.length(left), F.length(right))

    def trim_affixes(prefix_len: Column, suffix_len: Column) -> Column:
        a, b = (
            F.substr(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
            for text in (left, right)
        )
        return F.struct(*alias_columns(a=_split_characters(a), b=_split_characters(b)))

    return bind_once(
        _binary_search_max(min_len, lambda n: F.startswith(right, F.left(left, n))),
        lambda prefix_len: bind_once(
            _binary_search_max(
                min_len - prefix_len, lambda n: F.endswith(right, F.right(left, n))
            ),
            lambda suffix_len: trim_affixes(prefix_len, suffix_len),
        ),
    )


def _split_characters(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")


def _binary_search_max(limit: Column, predicate: Callable[[Column], Column]) -> Column:
    """Binary search for the largest integer in [0, `limit`] satisfying a monotonic `predicate`."""
    steps = F.lit([1 << bit for bit in reversed(range(31))])
    return bind_once(
        limit,
        lambda upper_bound: F.aggregate(
            steps,
            F.lit(0),
            lambda n, step: F.when(
                (step <= upper_bound - n) & predicate(n + step), n + step
            ).otherwise(n),
        ),
    )


def _banded_edit_distance(
    row_chars: Column, column_chars: Column, max_edits: int
) -> Column:
    """Return the edit distance of two arrays if at most `max_edits`, else some larger value."""
    band_mask = (1 << 2 * max_edits + 1) - 1
    above_first_row_mask = (1 << max_edits) - 1
    last_diagonal = F.size(row_chars) - F.size(column_chars) + max_edits

    def bitwise_or(*masks: Column) -> Column:
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    def bitwise_nor(*masks: Column) -> Column:
        return bitwise_or(*masks).bitwiseXOR(band_mask)

    def advance(state: Column, character: Column) -> Column:
        match_mask = bitwise_or(
            *(
                F.when(
                    F.get(row_chars, state.top + bit) == character, 1 << bit
                ).otherwise(0)
                for bit in range(2 * max_edits + 1)
            )
        )

        def compute_diagonal_zero(matches: Column) -> Column:
            carry_bits = (matches.bitwiseAND(state.up) + state.up).bitwiseXOR(state.up)
            return bitwise_or(carry_bits, matches, state.down).bitwiseAND(band_mask)

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_positive = bitwise_or(
                state.down, bitwise_nor(diagonal_zero, state.up)
            )
            shifted_diagonal_zero = F.shiftright(diagonal_zero, 1)
            return F.struct(
                *alias_columns(
                    top=state.top + 1,
                    up=bitwise_or(
                        diagonal_zero.bitwiseAND(state.up),
                        bitwise_nor(shifted_diagonal_zero, horizontal_positive),
                    ),
                    down=shifted_diagonal_zero.bitwiseAND(horizontal_positive),
                    edits=state.edits + 1 - F.getbit(diagonal_zero, last_diagonal),
                )
            )

        next_state = bind_once(
            bind_once(match_mask.cast("long"), compute_diagonal_zero),
            compute_next_state,
        )
        return F.when(state.edits > max_edits, state).otherwise(next_state)

    initial_state = alias_columns(
        top=F.lit(-max_edits),
        up=F.lit(band_mask ^ above_first_row_mask).cast("long"),
        down=F.lit(above_first_row_mask).cast("long"),
        edits=F.abs(F.size(row_chars) - F.size(column_chars)),
    )
    return F.aggregate(column_chars, F.struct(*initial_state), advance).edits
