"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk 2018).

In each pass every node merges into the node with the smallest hash within two hops. The graph
shrinks by a constant factor per pass, so even a long chain takes a logarithmic number of passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from spinmart.operators.basics import symmetrize_pairs
from spinmart.operators.joins import skew_join
from spinmart.scratch import materialize


def _find_representatives(edges: DataFrame, seed: str) -> DataFrame:
    """Map each node to its representative: the node with the smallest hash within two hops."""
    directed_edges = symmetrize_pairs(edges, ["src"], ["dst"])

    def sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node")
        )

    one_hop_min = directed_edges.groupBy("dst").agg(
        F.min(least(sort_key("src"), sort_key("dst"))).alias("best")
    )
    return (
        skew_join(directed_edges, one_hop_min, ["dst"])
        .groupBy(col("src").alias("node"))
        .agg(F.min("best")["node"].alias("leader"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, representatives: DataFrame, df_like: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    mapping = representatives.select("node", "leader").toDF(column, "_next")
    joined = skew_join(df, mapping, [column], "left", left_like=df_like)
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` of a ``src``-``dst`` edge list with a ``component``, one of its members' ids."""
    not_self_loop = col("src") != col("dst")
    edges = materialize(edges.filter(not_self_loop))
    mappings = []
    while not mappings or not edges.isEmpty():
        representatives = materialize(
            _find_representatives(edges, seed=str(len(mappings)))
        )
        mappings.append(representatives)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "src", representatives, edges),
            "dst",
            representatives,
            edges,
        ).filter(not_self_loop)
        canonical_edges = contracted.select(
            least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        )
        edges = materialize(canonical_edges.distinct())

    # Compose the mappings in reverse order to keep each join as small as that pass's graph.
    labels = mappings.pop()
    for representatives in reversed(mappings):
        labels = materialize(
            _relabel_nodes(representatives, "leader", labels, representatives)
        )
    return labels.select("node", col("leader").alias("component"))
