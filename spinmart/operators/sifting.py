"""Bloom filtering that identifies most of a join's unmatched rows without shuffling them.

The build side's join keys are added to a size-bounded Bloom filter, which is broadcast. A row that fails the filter has
no match. Beyond tens of millions of keys the filter saturates and passes every row, which affects only performance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

_MAX_FILTER_WORDS = 2**20
_KEYS_PER_WORD = 6


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into possible matches and definite non-matches. Each key sets three bits of one 64-bit word."""
    n_words = min(build_df.count() // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = pmod(xxhash64(*keys), lit(n_words))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, hash({', '.join(keys)}) >> {shift})" for shift in (0, 8, 16)
        )
    )
    # Prefix these columns with a key name to avoid column name collisions.
    word_column = f"{keys[0]}_word"
    bits_column = f"{keys[0]}_bits"
    bloom_filter = broadcast(
        build_df.groupBy(word_index.alias(word_column)).agg(
            bit_or(bitmask).alias(bits_column)
        )
    )
    might_match = (word_index == col(word_column)) & (
        col(bits_column).bitwiseAND(bitmask) == bitmask
    )
    return probe_df.join(bloom_filter, might_match, "left_semi"), probe_df.join(
        bloom_filter, might_match, "left_anti"
    )
