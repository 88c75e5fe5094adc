"""Column expressions for checking whether two strings are within a bounded edit distance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    call_function,
    get,
    getbit,
    length,
    lit,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from retailrec.llm.tables import let

MAX_BAND_EDITS = 30


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance, in code points, is at most ``max_edits``.

    Uses Myers's bit-vector algorithm on a diagonal band (Hyyrö, 2003). One long holds a column
    of the band: bit ``k`` of column ``j`` represents row ``j - max_edits + k``. The state fields
    ``up`` and ``down`` mark vertical deltas of +1 and -1 (VP and VN in the paper), and the
    distance is tracked along the diagonal that ends in the last cell.
    """
    if not 0 <= max_edits <= MAX_BAND_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_BAND_EDITS}")
    band_mask = (1 << (2 * max_edits + 1)) - 1
    upper_band_mask = (1 << max_edits) - 1

    def compute_distance(pair: Column) -> Column:
        rows, columns = pair["rows"], pair["columns"]
        length_diff = size(rows) - size(columns)

        def build_match_mask(column: Column) -> Column:
            bits = (
                when(
                    get(rows, column + (k - max_edits)) == columns[column],
                    _long_literal(1 << k),
                )
                for k in range(2 * max_edits + 1)
            )
            return _bitwise_or_all(*(bit.otherwise(0) for bit in bits))

        def advance(state: Column, column: Column) -> Column:
            vp, vn = state["up"], state["down"]

            def find_diagonal_zeros(matches: Column) -> Column:
                return _bitwise_or_all(
                    (matches.bitwiseAND(vp) + vp).bitwiseXOR(vp), matches, vn
                )

            def next_state(d0: Column) -> Column:
                hp = _bitwise_or_all(vn, bitwise_not(_bitwise_or_all(d0, vp)))
                shifted_d0 = shiftright(d0, 1)
                next_vp = _bitwise_or_all(
                    d0.bitwiseAND(vp), bitwise_not(_bitwise_or_all(shifted_d0, hp))
                )
                edits = state["edits"] + 1 - getbit(d0, length_diff + max_edits)
                return _state(
                    next_vp.bitwiseAND(band_mask), shifted_d0.bitwiseAND(hp), edits
                )

            d0 = let(build_match_mask(column), find_diagonal_zeros).bitwiseAND(
                band_mask
            )
            return when(state["edits"] > max_edits, state).otherwise(
                let(d0, next_state)
            )

        initial_state = _state(
            _long_literal(band_mask - upper_band_mask),
            _long_literal(upper_band_mask),
            F.abs(length_diff),
        )
        return aggregate(transform(columns, lambda _, j: j), initial_state, advance)[
            "edits"
        ]

    pair = struct(
        _code_points(left).alias("rows"), _code_points(right).alias("columns")
    )
    return let(pair, compute_distance) <= max_edits


def bigram_parity(text: Column) -> Column:
    """Return a 64-bit parity signature in which each character bigram flips one bit.

    An edit removes at most two bigrams and adds at most two, so it changes at most four bits.
    """

    def compute_parity(codes: Column) -> Column:
        def bigram_bit(code: Column, index: Column) -> Column:
            return call_function(
                "shiftleft", _long_literal(1), F.hash(code, get(codes, index + 1))
            )

        return aggregate(
            transform(codes, bigram_bit),
            _long_literal(0),
            lambda acc, bit: acc.bitwiseXOR(bit),
        )

    return let(_code_points(text), compute_parity)


def _code_points(text: Column) -> Column:
    characters = F.slice(split(text, ""), 1, length(text))
    return transform(characters, lambda character: F.ascii(character))


def _state(vp: Column, vn: Column, edits: Column) -> Column:
    return struct(vp.alias("up"), vn.alias("down"), edits.alias("edits"))


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
