"""Skew-aware equi-joins that distribute each hot key across many tasks.

Adaptive query execution splits a skewed partition only when both join inputs come directly from a
shuffle and nothing downstream relies on their partitioning. That rules out the usual case here, a
join to an aggregated dimension, so hot keys are salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from spinmart.operators.hot_keys import HotKeys, sample_key_counts
from spinmart.operators.sifting import split_by_bloom_filter
from spinmart.scratch import write_scratch
from spinmart.sizes import fits_broadcast

# These limit how much of a large table is broadcast. They affect the join strategy, never the result.
_MAX_HOT_KEYS = 30_000
_MAX_MATCHES_PER_HOT_KEY = 16


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    left_like: DataFrame | None = None,
    left_exploded: bool = False,
    right_skewed: bool = False,
) -> DataFrame:
    """Return the rows of ``left.join(right, keys, how)`` without sending all rows of a hot key to one task.

    The right side is broadcast if it fits the broadcast threshold. Otherwise the left side's hot
    keys are salted, as are the right side's if ``right_skewed``. ``left_like`` is a cheaper DataFrame
    with the same key distribution, sampled instead of ``left``. Spark's size estimates ignore the
    rows added by an explode, so ``left_exploded`` prevents it from broadcasting the left side.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        right_skewed and how != "inner"
    ):
        raise ValueError(f"A salted {how} join would repeat the rows that it copies")
    if any(
        left.schema[key].dataType.simpleString()
        != right.schema[key].dataType.simpleString()
        for key in keys
    ):
        raise TypeError(
            f"The keys {list(keys)} must have the same types on both sides, since they are hashed"
        )
    if fits_broadcast(right):
        return left.join(broadcast(right), list(keys), how)

    left_hot_keys = HotKeys.find(left if left_like is None else left_like, keys)
    right_hot_keys = HotKeys.find(right, keys) if right_skewed else None
    salt_columns = []
    if left_hot_keys:
        left, right = left_hot_keys.scatter(
            left, "_left_salt"
        ), left_hot_keys.replicate(right, "_left_salt")
        salt_columns.append("_left_salt")
    if right_hot_keys:
        left, right = right_hot_keys.replicate(
            left, "_right_salt"
        ), right_hot_keys.scatter(right, "_right_salt")
        salt_columns.append("_right_salt")
    if left_exploded:
        left = left.hint("merge")
    return left.join(right, [*keys, *salt_columns], how).drop(*salt_columns)


def popular_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join a left side that is cheap to scan and dominated by a few hot keys.

    Right rows matching the most frequent keys are broadcast, however large the right side is. The remaining left rows
    are Bloom-filtered so that only possible matches are shuffled, with salting on both sides.
    """
    if fits_broadcast(right):
        return skew_join(left, right, keys)
    key_hash = xxhash64(*keys)

    def filter_by_key_hash(
        df: DataFrame, hashes: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return df.join(
            broadcast(hashes.toDF("_key_hash")), key_hash == col("_key_hash"), how
        )

    hot_keys = (
        sample_key_counts(left, keys)
        .orderBy(desc("count"), "key_hash")
        .limit(_MAX_HOT_KEYS)
        .select("key_hash")
    )
    hot_keys = write_scratch(hot_keys)
    match_counts = (
        filter_by_key_hash(right, hot_keys).groupBy(key_hash.alias("key_hash")).count()
    )
    high_fanout_keys = match_counts.filter(col("count") > _MAX_MATCHES_PER_HOT_KEY)
    broadcast_keys = write_scratch(
        hot_keys.join(broadcast(high_fanout_keys), "key_hash", "left_anti")
    )
    remaining_right = filter_by_key_hash(right, broadcast_keys, "left_anti")
    left_candidates, _ = split_by_bloom_filter(
        filter_by_key_hash(left, broadcast_keys, "left_anti"), remaining_right, keys
    )
    shuffle_joined = skew_join(
        left_candidates, remaining_right, keys, right_skewed=True
    )
    return left.join(
        broadcast(filter_by_key_hash(right, broadcast_keys)), list(keys)
    ).unionByName(shuffle_joined)
