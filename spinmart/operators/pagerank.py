"""Weighted PageRank with a guaranteed relative error bound on every score.

Teleportation and dangling nodes contribute the same base term to every node. Up to scaling, the scores therefore
solve ``x = base + damping * P'x``. Any vector solves that equation for some implied base per node, and the ratio
of the largest to the smallest implied base bounds its relative error. That ratio is the convergence criterion.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when

from spinmart.operators.basics import union_by_name
from spinmart.operators.hot_keys import HotKeys
from spinmart.operators.joins import skew_join
from spinmart.scratch import materialize
from spinmart.sizes import fits_broadcast

# Iterations within a job reuse the same shuffle of the transitions, and lineage is truncated between jobs.
_ITERATIONS_PER_JOB = 8

# A node's most recent scores, oldest first.
_SCORE_HISTORY_COLUMNS = [
    f"score_{lag}" for lag in range(_ITERATIONS_PER_JOB, 0, -1)
] + ["score"]

# Extrapolation usually halves the work, but only plain iteration is guaranteed to converge, so later jobs fall back to it.
_EXTRAPOLATED_JOBS = 6


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Compute the ``share`` of its score that ``node`` passes to ``dst``. Null-share self-loops retain every node."""
    edges = materialize(edges)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    share = damping * col("weight") / col("total")
    transitions = skew_join(edges, out_weights, ["src"]).select(
        col("src").alias("node"), "dst", share.alias("share")
    )
    return union_by_name([transitions, nodes.select("node", col("node").alias("dst"))])


def _iterate(
    transitions: DataFrame, hot_keys: HotKeys | None, scores: DataFrame
) -> DataFrame:
    """Run one job's iterations with a base of 1 and return each node's score history."""
    shifted_history = [
        F.max(when(col("share").isNull(), col(name)))
        for name in _SCORE_HISTORY_COLUMNS[1:]
    ]
    new_score = 1 + coalesce(F.sum(col("score") * col("share")), lit(0.0))
    history = scores.select(
        "node", *[col("score").alias(name) for name in _SCORE_HISTORY_COLUMNS]
    )
    for _ in range(_ITERATIONS_PER_JOB):
        source_scores = hot_keys.replicate(history, "piece") if hot_keys else history
        contributions = transitions.join(
            source_scores.hint("shuffle_hash"),
            ["node", "piece"] if hot_keys else "node",
        )
        history = (
            contributions.groupBy("dst")
            .agg(*shifted_history, new_score)
            .toDF("node", *_SCORE_HISTORY_COLUMNS)
        )
    return history


def _fit_extrapolation_weights(history: DataFrame, bases: list[Column]) -> np.ndarray:
    """Fit least-squares weights so that the weighted sum of iterates has an implied base closest to 1 at every node."""
    pairs = list(combinations_with_replacement(range(len(bases)), 2))
    products = array(*[F.sum(bases[i] * bases[j]) for i, j in pairs])
    sums, targets = history.agg(products, array(*map(F.sum, bases))).first()
    gram = np.zeros((len(bases), len(bases)))
    for (i, j), value in zip(pairs, sums):
        gram[i, j] = gram[j, i] = value
    return np.linalg.lstsq(gram, targets, rcond=None)[0]


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.00099,
) -> DataFrame:
    """Compute each ``node``'s ``score`` within relative error ``tolerance``, from edges ``src``, ``dst``, ``weight``."""
    transitions = materialize(_build_transitions(nodes, edges, damping))
    scores = transitions.filter(col("share").isNull()).select(
        "node", lit(1 / (1 - damping)).alias("score")
    )
    if scores.isEmpty():
        return scores
    hot_keys = (
        None if fits_broadcast(transitions) else HotKeys.find(transitions, ["node"])
    )
    if hot_keys:
        transitions = materialize(hot_keys.scatter(transitions, "piece"))

    bases = [
        1 + col(before) - col(after)
        for before, after in zip(_SCORE_HISTORY_COLUMNS, _SCORE_HISTORY_COLUMNS[1:])
    ]
    for job_no in count():
        history = materialize(_iterate(transitions, hot_keys, scores))
        weights = (
            _fit_extrapolation_weights(history, bases)
            if job_no < _EXTRAPOLATED_JOBS
            else np.eye(len(bases))[-1]
        )
        weighted_base = sum(
            weight * base for weight, base in zip(weights.tolist(), bases)
        )
        weighted_score = sum(
            weight * col(name)
            for weight, name in zip(weights.tolist(), _SCORE_HISTORY_COLUMNS)
        )
        min_base, max_base, total_score = history.agg(
            F.min(weighted_base), F.max(weighted_base), F.sum(weighted_score)
        ).first()
        if max_base <= min_base * (1 + tolerance):
            return history.select("node", (weighted_score / total_score).alias("score"))
        scores = history.select(
            "node", (weighted_score - weighted_base + 1).alias("score")
        )
