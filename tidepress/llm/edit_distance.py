"""Bounded edit distance as a SQL expression, using a banded bit-parallel algorithm.

A bit vector stores the differences between adjacent cells in one column of the distance matrix
(Myers 1999). Only the `2k + 1` diagonals reachable at cost `k` are kept, and the vector shifts down
one row per column (Hyyrö 2003), so it fits in one machine word for strings of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepress.llm.frames import let

MAX_EDITS = 30


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance, in code points, is at most `max_edits`."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"The number of edits must be from 0 to {MAX_EDITS}.")

    def is_within_limit(trimmed: Column) -> Column:
        return _banded_distance(trimmed[0], trimmed[1], max_edits) <= max_edits

    has_similar_length = F.abs(F.length(left) - F.length(right)) <= max_edits
    return F.when(
        has_similar_length, let(_strip_common_affixes(left, right), is_within_limit)
    ).otherwise(False)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix, in code points."""
    return _longest_match_length(
        F.left, left, right, F.least(F.length(left), F.length(right))
    )


def mismatch_positions(text: Column, pivot: Column, max_edits: int) -> Column:
    """Return the positions in `pivot` where `text` diverges from it after up to `max_edits` edits.

    For any pivot, two strings within `max_edits` edits share at least one such position. If one
    diverges from the pivot first, that is also where the two first differ, and an edit there
    reduces their distance by one.
    """

    def extend_match(text_pos: Column, pivot_pos: Column) -> Column:
        match_length = common_prefix_length(
            F.substr(text, text_pos + 1), F.substr(pivot, pivot_pos + 1)
        )
        return let(
            match_length, lambda length: F.array(text_pos + length, pivot_pos + length)
        )

    def expand_edits(position: Column) -> Column:
        steps = F.lit([[0, 0], [1, 1], [1, 0], [0, 1]])
        return F.transform(
            steps,
            lambda step: extend_match(position[0] + step[0], position[1] + step[1]),
        )

    reachable = F.aggregate(
        F.array_repeat(F.lit(0), max_edits),
        F.array(extend_match(F.lit(0), F.lit(0))).cast("array<array<int>>"),
        lambda positions, _: F.array_distinct(
            F.flatten(F.transform(positions, expand_edits))
        ),
    )
    return F.array_distinct(F.transform(reachable, lambda position: position[1]))


def _longest_match_length(
    slice_fn, left: Column, right: Column, limit: Column
) -> Column:
    """Binary search for the largest length up to `limit` at which `slice_fn` of both is equal."""

    def binary_search(args: Column) -> Column:
        def try_extend(length: Column, bit: Column) -> Column:
            candidate = length + F.call_function("shiftleft", F.lit(1), bit)
            is_match = slice_fn(args["left"], candidate) == slice_fn(
                args["right"], candidate
            )
            return F.when((candidate <= args["limit"]) & is_match, candidate).otherwise(
                length
            )

        bits = F.sequence(
            F.floor(F.log2(args["limit"] + 1)).cast("int"), F.lit(0), F.lit(-1)
        )
        return F.aggregate(bits, F.lit(0), try_extend)

    return let(
        F.struct(left.alias("left"), right.alias("right"), limit.alias("limit")),
        binary_search,
    )


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Return both strings as character arrays with their common prefix and suffix removed."""

    def trim_and_split(prefix_len: Column, suffix_len: Column) -> Column:
        trimmed = [
            F.substr(t, prefix_len + 1, F.length(t) - prefix_len - suffix_len)
            for t in (left, right)
        ]
        return F.array(*(F.array_remove(F.split(text, ""), "") for text in trimmed))

    def strip_affixes(prefix_len: Column) -> Column:
        remaining = F.least(F.length(left), F.length(right)) - prefix_len
        return let(
            _longest_match_length(F.right, left, right, remaining),
            lambda suffix_len: trim_and_split(prefix_len, suffix_len),
        )

    return let(common_prefix_length(left, right), strip_affixes)


def _banded_distance(row_chars: Column, column_chars: Column, max_edits: int) -> Column:
    """Return the edit distance between two character arrays, exact up to `max_edits`.

    Larger distances return some value above `max_edits`.

    Bit `b` represents the row `b - max_edits` below the main diagonal. `rises` and `falls` mark
    the cells of the previous column with a vertical delta of +1 and -1, respectively. The distance
    is tracked along the diagonal that ends in the last cell of the matrix.
    """
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1
    padding_mask = (1 << max_edits) - 1
    last_diagonal = F.size(row_chars) - F.size(column_chars) + max_edits

    def to_bigint(bits: int) -> Column:
        return F.lit(bits).cast("bigint")

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(to_bigint(band_mask))

    def make_state(
        rises: Column, falls: Column, distance: Column, column: Column
    ) -> Column:
        fields = {
            "rises": rises,
            "falls": falls,
            "distance": distance,
            "column": column,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def process_column(state: Column, character: Column) -> Column:
        rises = state["rises"]
        falls = state["falls"]
        column = state["column"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            """Return the bitmask of cells equal to their upper-left neighbour (D0)."""
            carries = (match_mask.bitwiseAND(rises) + rises).bitwiseXOR(rises)
            return (
                carries.bitwiseOR(match_mask)
                .bitwiseOR(falls)
                .bitwiseAND(to_bigint(band_mask))
            )

        def advance_state(diagonal_zero: Column) -> Column:
            horizontal_pos = falls.bitwiseOR(bitwise_nor(diagonal_zero, rises))
            horizontal_neg = diagonal_zero.bitwiseAND(rises)
            shifted = F.shiftright(diagonal_zero, 1)
            return make_state(
                horizontal_neg.bitwiseOR(bitwise_nor(shifted, horizontal_pos)),
                shifted.bitwiseAND(horizontal_pos),
                state["distance"] + 1 - F.bit_get(diagonal_zero, last_diagonal),
                column + 1,
            )

        match_mask = sum(
            F.when(
                F.get(row_chars, column + (bit - max_edits)) == character,
                to_bigint(1 << bit),
            ).otherwise(0)
            for bit in range(band_width)
        )
        next_state = let(let(match_mask, compute_diagonal_zero), advance_state)
        return F.when(state["distance"] > max_edits, state).otherwise(next_state)

    # Values in the padding rows above the matrix decrease towards row 0, then increase from there.
    initial_state = make_state(
        to_bigint(band_mask - padding_mask),
        to_bigint(padding_mask),
        F.abs(last_diagonal - max_edits),
        F.lit(0),
    )
    return F.aggregate(column_chars, initial_state, process_column)["distance"]
