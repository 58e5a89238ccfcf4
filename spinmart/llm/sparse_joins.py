"""Joins with a low match rate, using a Bloom filter to avoid shuffling most unmatched rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spinmart.operators.joins import skew_join
from spinmart.operators.sifting import split_by_bloom_filter


def sparse_join(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an ``inner`` or ``left`` join. ``partners`` is scanned multiple times, as is ``rows`` for a left join."""
    candidates, unmatched = split_by_bloom_filter(rows, partners, keys)
    joined = skew_join(candidates, partners, keys, how, left_exploded=True)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )
