"""A Bloom filter to identify, before a shuffle, rows that cannot match a table that is too large to broadcast."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.functions.columns import quote_columns
from starboard.operators.sizes import get_broadcast_budget
from starboard.storage.scratch import materialize

KEYS_PER_WORD = 6
# Above this, the false positive rate would exceed one in six.
MAX_KEYS_PER_WORD = 16
BITS_PER_KEY = 4

_BYTES_PER_WORD = 32


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter of a table's keys, as a small table of 64-bit words. Each key sets a few bits of one word."""

    on: Sequence[str]
    words: DataFrame
    n_words: int

    @classmethod
    def of(cls, table: DataFrame, on: Sequence[str]) -> KeyBloomFilter | None:
        """Build a Bloom filter over the columns ``on``, or return None if it would be too large to broadcast."""
        max_words = get_broadcast_budget(table) // _BYTES_PER_WORD
        if max_words < 1 or (n_keys := table.count()) > max_words * MAX_KEYS_PER_WORD:
            return None
        n_words = min(max_words, max(1, math.ceil(n_keys / KEYS_PER_WORD)))
        words = table.groupBy(_word_index(on, n_words).alias("_word")).agg(
            F.bit_or(_bits(on)).alias("_bits")
        )
        return cls(on, materialize(words), n_words)

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Flag every row whose key is in the table, plus a few false positives. Key types must match the table's."""
        joined = df.join(
            F.broadcast(self.words),
            _word_index(self.on, self.n_words) == F.col("_word"),
            "left",
        )
        missing_bits = _bits(self.on).bitwiseAND(F.bitwise_not("_bits"))
        return joined.withColumn(flag_column, missing_bits.eqNullSafe(0)).drop(
            "_word", "_bits"
        )


def _word_index(on: Sequence[str], n_words: int) -> Column:
    return F.expr(
        f"shiftrightunsigned(xxhash64({quote_columns(on)}), {6 * BITS_PER_KEY}) % {n_words}"
    )


def _bits(on: Sequence[str]) -> Column:
    bit_positions = (
        f"int(shiftright(xxhash64({quote_columns(on)}), {6 * bit}) & 63)"
        for bit in range(BITS_PER_KEY)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
