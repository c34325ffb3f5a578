"""Bloom filter joins for lookups that are too large to broadcast but match few rows.

The lookup's keys are hashed into a Bloom filter of bounded size, which is broadcast as a table of
64-bit words. Only rows that pass the filter are shuffled and joined. A saturated filter sends more
false positives to the join, but never changes the result.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from threadtiers.plans.lineage import spooled
from threadtiers.plans.skew import HotKeyDetector, lookup_join, shuffled_join

# Up to this many keys, broadcasting them is cheaper than building a filter.
_FEW_KEYS = 100_000
# With three bits set per key, this gives a false positive rate of about 1%.
_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 21


class KeyFilter:
    """Join key filter for a ``lookup`` with few rows per ``key``.

    The lookup is read several times, so materialize it first.
    """

    def __init__(self, lookup: DataFrame, key: str):
        self._lookup, self._key = lookup, key
        self.size = lookup.count()

    def join(
        self, rows: DataFrame, how: str, probe: HotKeyDetector | None = None
    ) -> DataFrame:
        """Join like :func:`lookup_join`, without shuffling rows that the filter rejects."""
        if self.size <= _FEW_KEYS:
            return lookup_join(rows, broadcast(self._lookup), self._key, how, probe)
        joined = shuffled_join(
            self.candidates(rows), self._lookup, self._key, how, probe
        )
        if how in ("inner", "left_semi"):
            return joined
        return joined.unionByName(
            self._sifted(rows, passing=False), allowMissingColumns=True
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all matching rows plus any false positives, which are deterministic per key."""
        if self.size <= _FEW_KEYS:
            return rows.join(broadcast(self._lookup), self._key, "left_semi")
        return self._sifted(rows, passing=True)

    def marked(self, rows: DataFrame, mark: str) -> DataFrame:
        """Add the boolean column ``mark``, which is false only for rows that cannot match."""
        if self.size <= _FEW_KEYS:
            keys = self._lookup.select(self._key).distinct().withColumn(mark, lit(True))
            return rows.join(broadcast(keys), self._key, "left").fillna(False, [mark])
        word_index, mask = self._place()
        might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        joined = rows.join(broadcast(self._words), word_index == col("_word"), "left")
        return joined.withColumn(mark, might_match).drop("_word", "_bits")

    def _sifted(self, rows: DataFrame, passing: bool) -> DataFrame:
        return (
            self.marked(rows, "_passes")
            .filter(col("_passes") == passing)
            .drop("_passes")
        )

    @cached_property
    def _words(self) -> DataFrame:
        word_index, mask = self._place()
        words = self._lookup.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        return spooled(words, "sieve")

    def _place(self) -> tuple[Column, Column]:
        """Return a key's word index and its bitmask within that word."""
        digest = xxhash64(col(self._key).cast(self._lookup.schema[self._key].dataType))
        positions = (
            shiftright(digest, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
        )
        a, b, c = (
            call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions
        )
        n_words = min(self.size // _KEYS_PER_WORD + 1, _MAX_WORDS)
        return shiftrightunsigned(digest, 18) % n_words, a.bitwiseOR(b).bitwiseOR(c)
