"""Bloom filter for pre-filtering the rows of a large table before a join, without a shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from retailrec.runtime import stage

# Maximum number of 64-bit words (one per row) in a Bloom filter, regardless of key count.
SIEVE_WORDS = 2**19


class KeyBloomFilter:
    """A Bloom filter over a key column, stored as a broadcast table of bounded size.

    There are no false negatives, but the false positive rate grows as the filter fills,
    so an exact join must follow. Keys are compared as strings.
    """

    def __init__(self, keys_df: DataFrame, key: str) -> None:
        key_hash = xxhash64(col(key).cast("string"))
        positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52)
        )
        masks = (
            call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions
        )
        self._word = pmod(key_hash, lit(SIEVE_WORDS))
        self._bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
        words = keys_df.groupBy(self._word.alias("_word"))
        self._words = stage(words.agg(bit_or(self._bits).alias("_bits")))

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether the row's key may be in the filter."""
        joined = df.join(broadcast(self._words), self._word == col("_word"), "left")
        might_contain = col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        return joined.withColumn(name, might_contain).drop("_word", "_bits")

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.mark(df, "_caught").filter("_caught").drop("_caught")
