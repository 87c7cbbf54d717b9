"""Prefilter a join's input to drop most non-matching rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.sql import quoted
from feedmill.workspace import materialize

KEYS_PER_WORD = 4
# Caps the broadcast size. The false positive rate climbs beyond about 100 million keys.
MAX_WORDS = 1 << 23


class BloomFilter:
    """Bloom filter over a materialized table's keys, stored as 64-bit words; each key sets four bits."""

    def __init__(self, materialized_df: DataFrame, keys: Sequence[str]):
        num_words = min(MAX_WORDS, materialized_df.count() // KEYS_PER_WORD + 1)
        hash_expr = f"xxhash64({', '.join(map(quoted, keys))})"
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
            for offset in (40, 46, 52, 58)
        )
        self._word_no = F.expr(f"pmod({hash_expr}, {num_words})")
        self._mask = F.expr(" | ".join(bit_exprs))
        grouped_by_word = materialized_df.groupBy(self._word_no.alias("filter_word_no"))
        self._words = materialize(
            grouped_by_word.agg(F.bit_or(self._mask).alias("filter_word")), "filter"
        )

    def keep_likely(self, df: DataFrame) -> DataFrame:
        """Return all rows whose keys are in the table, with a false positive rate of about 1%."""
        all_bits_set = F.col("filter_word").bitwiseAND(self._mask) == self._mask
        might_contain = (F.col("filter_word_no") == self._word_no) & all_bits_set
        return df.join(F.broadcast(self._words), might_contain, "left_semi")
