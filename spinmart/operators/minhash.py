"""Set similarity join using MinHash LSH banding (Broder 1997; Indyk and Motwani 1998).

Banding only generates candidate pairs. Each is then verified exactly, so false negatives are possible
but false positives are not.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pandas_udf,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from spinmart.operators.basics import repartition_by_keys, union_by_name
from spinmart.operators.cooccurrence import tiled_pairs
from spinmart.operators.joins import skew_join
from spinmart.scratch import materialize, write_scratch

# Assumed similarity of two unrelated sets, due to items that appear in nearly every set.
_BASELINE_SIMILARITY = 0.03


def choose_band_params(n_sets: int, threshold: float, recall: float) -> tuple[int, int]:
    """Return the number of bands and the number of hashes per band.

    Band length grows with the number of sets, which limits random collisions to about one per set and band.
    """
    band_length = max(
        3, math.ceil(math.log(max(n_sets, 1)) / -math.log(_BASELINE_SIMILARITY))
    )
    if threshold >= 1:
        return 1, band_length
    return (
        math.ceil(math.log(1 - recall) / math.log(1 - threshold**band_length)),
        band_length,
    )


def _assign_set_ids(owner_items: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's set ``size`` and ``set_id``, which is the smallest owner with an identical set."""
    digest = struct(
        bit_xor("item").alias("low"), bit_xor(xxhash64("item")).alias("high")
    )
    owners = owner_items.groupBy("owner").agg(
        count("*").alias("size"), digest.alias("digest")
    )
    owners = materialize(owners.where(col("size") >= min_size))
    set_ids = owners.groupBy("size", "digest").agg(F.min("owner").alias("set_id"))
    return skew_join(owners, set_ids, ["size", "digest"]).drop("digest")


def _compute_signatures(members: DataFrame, n_bins: int) -> DataFrame:
    """Compute one ``signature`` per set using one-permutation hashing (Li et al. 2012; Shrivastava 2017).

    Each item is hashed once into one of ``n_bins`` bins, and each bin keeps its minimum, so a set of any size shuffles
    at most one signature per task. Densification fills each empty bin from the first non-empty bin in its probe order.
    """

    # Nested functions are pickled by value, so executors don't need this package installed.
    @pandas_udf("array<long>")
    def densify(minima: pd.Series) -> pd.Series:
        bin_priority = np.random.default_rng(0).integers(
            1, 2**31, (n_bins, n_bins), np.int32
        )
        np.fill_diagonal(bin_priority, 0)
        return minima.map(
            lambda items: items[bin_priority[items % n_bins].argmin(axis=0)]
        )

    bins = members.groupBy("set_id", "size", pmod("item", lit(n_bins))).agg(
        F.min("item").alias("item")
    )
    sparse_signatures = (
        repartition_by_keys(bins, "set_id")
        .groupBy("set_id", "size")
        .agg(sort_array(collect_list("item")).alias("minima"))
    )
    return sparse_signatures.select(
        "set_id", "size", densify("minima").alias("signature")
    )


def _find_candidate_pairs(
    members: DataFrame, n_bands: int, band_length: int, threshold: float
) -> DataFrame:
    signatures = _compute_signatures(
        members.withColumn("item", xxhash64("item")), n_bands * band_length
    )
    bands = signatures.withColumn("band", explode(sequence(lit(0), lit(n_bands - 1))))
    bucket = xxhash64(
        "band", F.slice("signature", col("band") * band_length + 1, band_length)
    ).alias("bucket")
    pairs = tiled_pairs(
        write_scratch(bands.select("set_id", "size", bucket)),
        ["bucket"],
        ["size", "set_id"],
    )
    return (
        pairs.where(col("size_a") / col("size_b") >= threshold)
        .drop("bucket")
        .distinct()
    )


def find_similar_sets(
    owner_items: DataFrame, threshold: float, min_size: int = 1, recall: float = 0.998
) -> DataFrame:
    """Return pairs ``owner_a`` < ``owner_b`` with ``jaccard`` of at least ``threshold``, and their overlap ``n_shared``.

    ``owner_items`` must be unique on ``owner`` and ``item``, a 64-bit hash. A pair exactly at the threshold is found
    with probability ``recall``. Identical sets are deduplicated before the search so they don't inflate LSH buckets.
    """
    owners = materialize(_assign_set_ids(owner_items, min_size))
    distinct_sets = owners.where(col("owner") == col("set_id"))
    members = materialize(
        skew_join(owner_items, distinct_sets, ["owner"]).drop("owner")
    )
    candidates = materialize(
        _find_candidate_pairs(
            members,
            *choose_band_params(distinct_sets.count(), threshold, recall),
            threshold,
        )
    )

    smaller, larger = (
        members.select(col("set_id").alias(name), "item")
        for name in ("set_id_a", "set_id_b")
    )
    candidate_items = skew_join(smaller, candidates, ["set_id_a"], right_skewed=True)
    shared_items = skew_join(candidate_items, larger, ["set_id_b", "item"], "left_semi")
    overlap_counts = shared_items.groupBy(*candidates.columns).agg(
        count("*").alias("n_shared")
    )
    jaccard = col("n_shared") / (col("size_a") + col("size_b") - col("n_shared"))
    scored = overlap_counts.select(
        "set_id_a", "set_id_b", "n_shared", jaccard.alias("jaccard")
    )
    similar_pairs = scored.where(col("jaccard") >= threshold)

    duplicate_sets = (
        owners.where(col("owner") != col("set_id")).select("set_id", "size").distinct()
    )
    identical_pairs = duplicate_sets.select("set_id", "set_id", "size", lit(1.0)).toDF(
        *similar_pairs.columns
    )
    pairs = materialize(union_by_name([similar_pairs, identical_pairs]))
    for side in ("a", "b"):
        set_owners = owners.select(
            col("set_id").alias(f"set_id_{side}"), col("owner").alias(side)
        )
        pairs = skew_join(pairs, set_owners, [f"set_id_{side}"], right_skewed=True)
    return pairs.where(
        (col("set_id_a") != col("set_id_b")) | (col("a") < col("b"))
    ).select(
        least("a", "b").alias("owner_a"),
        greatest("a", "b").alias("owner_b"),
        "n_shared",
        "jaccard",
    )
