"""Bitsets of small integers, stored as arrays of 64-bit words.

Unlike ``collect_set``, these aggregates are fixed-width and so support code generation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, bit_count, expr


def bitset_agg(value_col: str, size: int) -> Column:
    """Aggregate a column's non-null values into a bitset. Values must be in ``[0, size)``."""
    return array(*_words(value_col, size))


def count_distinct_small(value_col: str, size: int) -> Column:
    """Count distinct values as the cardinality of :func:`bitset_agg`, with no extra shuffle."""
    return sum(map(bit_count, _words(value_col, size)))


def bitset_to_array(bitset_col: str) -> Column:
    """Return a bitset's values, scanning each word only from its lowest to its highest set bit."""
    bit_range = "sequence(instr(reverse(bin(word)), '1') - 1, length(bin(word)) - 1)"
    set_bits = f"filter({bit_range}, bit -> word <> 0 AND getbit(word, bit) = 1)"
    return expr(
        f"flatten(transform({bitset_col}, (word, n) -> transform({set_bits}, b -> 64 * n + b)))"
    )


def _words(value_col: str, size: int) -> list[Column]:
    return [
        expr(
            f"bit_or(if({value_col} DIV 64 = {word_index}, shiftleft(1L, {value_col} % 64), 0L))"
        )
        for word_index in range(size // 64 + 1)
    ]
