"""Detection and salting of hot keys, which have too many rows for a single task."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from spinmart.operators.basics import array_literal
from spinmart.session import get_shuffle_partitions

# Sampling only affects how rows are distributed across tasks, never which rows are returned.
_SAMPLE_FRACTION = 0.02

# Salt buckets hash to arbitrary partitions, so they are kept small enough for several to share one.
_SALTS_PER_PARTITION = 16


def sample_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each ``key_hash`` in a sample of ``df``."""
    return (
        df.select(*keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*keys).alias("key_hash"))
        .count()
    )


@dataclass(frozen=True)
class HotKeys:
    """A set of hot keys, where ``pieces`` maps each key hash to its number of salt buckets.

    A key is hot if it would fill half a shuffle partition by itself. There are therefore at most two per
    partition regardless of data size, which makes them safe to collect and broadcast.
    """

    keys: Sequence[str]
    pieces: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Detect hot keys in a sample of ``df``, or return None if there are none."""
        counts = sample_key_counts(df, keys)
        total = counts.agg(F.sum("count")).scalar()
        key_loads = counts.withColumn(
            "partitions", col("count") / total * get_shuffle_partitions(df.sparkSession)
        )
        hot_keys = key_loads.filter((col("partitions") > 0.5) & (col("count") > 1))
        # Cap salts at the sampled row count, so the replicated side stays small relative to the join output.
        n_salts = least(ceil(col("partitions") * _SALTS_PER_PARTITION), "count")
        salt_counts = dict(hot_keys.select("key_hash", n_salts).collect())
        return cls(keys, salt_counts) if salt_counts else None

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self.keys).isin(list(self.pieces))

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        """Add each row's salt count as ``_pieces``. Only hot rows scan the lookup array, which is sorted hottest first."""
        hashes, counts = zip(*sorted(self.pieces.items(), key=lambda entry: -entry[1]))
        position = array_position(
            array_literal(hashes, "bigint"), xxhash64(*self.keys)
        ).cast("int")
        n_salts = when(
            self.is_hot(), get(array_literal(counts, "bigint"), position - 1)
        )
        return df.withColumn("_pieces", coalesce(n_salts, lit(1)))

    def scatter(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt depends on the row's values and input partition but not on row order, so it is deterministic
        across task retries, and identical rows from different partitions are still spread out.
        """
        hashable_columns = [
            f"`{name.replace('`', '``')}`"
            for name, dtype in df.dtypes
            if not re.search("map<|variant", dtype)
        ]
        salt = pmod(xxhash64(*hashable_columns, spark_partition_id()), col("_pieces"))
        return self._with_pieces(df).withColumn(salt_column, salt).drop("_pieces")

    def replicate(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        all_salts = explode(sequence(lit(0), col("_pieces") - 1))
        return self._with_pieces(df).withColumn(salt_column, all_salts).drop("_pieces")
