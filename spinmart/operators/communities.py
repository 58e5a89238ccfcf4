"""Community detection using the Louvain method (Blondel et al. 2008) with parallel node moves.

A graph is an edge list of ``src``, ``dst``, ``weight``, with every edge in both directions. Weights are
integers so that their sums do not depend on row order.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spinmart.operators.basics import union_by_name
from spinmart.operators.joins import skew_join
from spinmart.scratch import checkpoint, materialize, write_scratch
from spinmart.session import get_shuffle_partitions, temporary_settings

# Weighted degree per salt bucket. Hubs are salted so that no single task gets all of their edges.
_PIECE_DEGREE = 20_000

# Target number of edges per task, reduced as far as the minimum to keep all cores busy.
_EDGES_PER_TASK = 2_000_000
_MIN_EDGES_PER_TASK = 25_000


def _relabel_endpoint(
    edges: DataFrame, endpoint: str, labels: DataFrame, edges_like: DataFrame
) -> DataFrame:
    """Replace one endpoint of each edge with its community."""
    communities = labels.select(col("node").alias(endpoint), "community")
    return (
        skew_join(edges, communities, [endpoint], left_like=edges_like)
        .drop(endpoint)
        .withColumnRenamed("community", endpoint)
    )


def _contract_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    community_edges = _relabel_endpoint(
        _relabel_endpoint(edges, "src", labels, edges), "dst", labels, edges
    )
    return community_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    degrees = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    return degrees.withColumn("community", col("node"))


def _salt_count(degree_col: str) -> Column:
    return floor(col(degree_col) / _PIECE_DEGREE) + 1


def _build_adjacency_lists(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collect ``neighbours`` per node ``dst`` and salt (``piece``). Each node is its own neighbour, with a null weight.

    The lists stay partitioned and sorted by the join keys, so no iteration has to shuffle them again.
    """
    spark, n_edges = edges.sparkSession, edges.count()
    cores = min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    # Use at least two partitions, because Spark does not treat a single partition as hash-partitioned.
    n_tasks = max(
        n_edges // _EDGES_PER_TASK, min(cores, n_edges // _MIN_EDGES_PER_TASK), 2
    )
    degrees = nodes.select("node", "degree")
    non_loop_edges = edges.filter(col("src") != col("dst")).withColumnRenamed(
        "src", "node"
    )
    hubs = write_scratch(
        degrees.filter(_salt_count("degree") > 1).toDF("dst", "hub_degree")
    )
    entries = skew_join(
        skew_join(non_loop_edges, degrees, ["node"]),
        hubs,
        ["dst"],
        "left",
        left_like=non_loop_edges,
    )
    entries = union_by_name([entries, degrees.withColumn("dst", col("node"))])
    entries = entries.withColumn(
        "piece", coalesce(pmod(xxhash64("node"), _salt_count("hub_degree")), lit(0))
    )
    neighbours = collect_list(struct("node", "degree", "weight")).alias("neighbours")
    # Disable AQE, because checkpointing an adaptive plan loses its output partitioning.
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        adjacency = (
            entries.repartition(n_tasks, "dst", "piece")
            .groupBy("dst", "piece")
            .agg(neighbours)
        )
        return checkpoint(adjacency.sortWithinPartitions("dst", "piece"))


def _find_best_communities(
    adjacency: DataFrame, labels: DataFrame, total_weight: float
) -> DataFrame:
    """Find each node's ``best`` and current (``own``) community in one edge shuffle. Hubs get one row per salt."""
    volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
    salts = explode(sequence(lit(0), _salt_count("degree") - 1)).alias("piece")
    messages = skew_join(labels, volumes, ["community"]).select(
        col("node").alias("dst"), salts, "community", "volume"
    )
    labelled_edges = adjacency.join(messages.hint("merge"), ["dst", "piece"]).select(
        "volume", "community", inline("neighbours")
    )
    candidates = (
        labelled_edges.withColumn(
            "piece", pmod(xxhash64("community"), _salt_count("degree"))
        )
        .repartition("node", "piece")
        .groupBy("node", "piece", "degree", "community", "volume")
        .agg(
            F.sum("weight").alias("weight"), count_if(isnull("weight")).alias("is_own")
        )
    )
    volume_without_node = col("volume") - col("is_own") * col("degree")
    gain = (
        coalesce("weight", lit(0)) - col("degree") / total_weight * volume_without_node
    ) / total_weight
    candidate = struct(gain.alias("gain"), "is_own", "community")
    current = when(col("is_own") == 1, candidate)
    return candidates.groupBy("node", "piece", "degree").agg(
        F.max(candidate).alias("best"), F.max(current).alias("own")
    )


def _merge_salted_hubs(choices: DataFrame) -> DataFrame:
    is_hub = _salt_count("degree") > 1
    hubs = (
        choices.filter(is_hub)
        .groupBy("node", "degree")
        .agg(F.max("best").alias("best"), F.max("own").alias("own"))
    )
    return union_by_name([choices.filter(~is_hub), write_scratch(hubs)])


def _move_nodes(choices: DataFrame, may_move: Column) -> DataFrame:
    """Move eligible nodes to the neighbouring community with the highest modularity gain.

    Also return each node's modularity contribution before the move (``before``) and potential gain (``promises``).
    """
    return choices.select(
        "node",
        "degree",
        when(may_move, col("best.community"))
        .otherwise(col("own.community"))
        .alias("community"),
        col("own.gain").alias("before"),
        (2 * (col("best.gain") - col("own.gain"))).alias("promises"),
    )


def _optimize_modularity(
    adjacency: DataFrame,
    labels: DataFrame,
    total_weight: float,
    tolerance: float,
    seed: str,
) -> tuple[DataFrame, float]:
    """Return the best labels and their gain once a full pass has a potential or actual gain below ``tolerance``."""
    has_hubs = not labels.filter(_salt_count("degree") > 1).isEmpty()
    best_labels, scores = labels, []
    for iteration in count():
        # Alternate between random halves of the nodes. If all moved at once, neighbours would keep swapping communities.
        may_move = (
            pmod(xxhash64("node", lit(f"{seed} {iteration // 2}")), lit(2))
            == iteration % 2
        )
        choices = write_scratch(
            _find_best_communities(adjacency, labels, total_weight).drop("piece")
        )
        next_labels = _move_nodes(
            _merge_salted_hubs(choices) if has_hubs else choices, may_move
        )
        # Decimal sums do not depend on row order, which keeps the convergence check deterministic.
        sums = next_labels.agg(
            *[
                F.sum(col(name).cast("decimal(28,24)"))
                for name in ("before", "promises")
            ]
        ).first()
        score, potential_gain = (float(value or 0) for value in sums)
        best_labels = labels if score >= max(scores, default=score) else best_labels
        scores.append(score)
        stalled = (
            iteration > 0
            and iteration % 2 == 0
            and max(scores) - max(scores[:-2]) < tolerance
        )
        if potential_gain < tolerance or stalled:
            return (
                best_labels.select("node", "degree", "community"),
                max(scores) - scores[0],
            )
        labels = next_labels


def louvain(edges: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Assign each ``node`` a ``community``, identified by a node id. The graph determines the number of communities.

    Each level contracts the previous level's communities into nodes, until the modularity gain falls below
    ``tolerance``. A final refinement lets individual nodes leave a community that they joined as part of a group.
    """
    graph = edges = materialize(edges)
    total_weight = float(edges.agg(F.sum("weight")).first()[0] or 1)
    nodes = materialize(_init_singleton_communities(edges))
    adjacency = _build_adjacency_lists(edges, nodes)
    level_labels, gain = _optimize_modularity(
        adjacency, nodes, total_weight, tolerance, "level 0"
    )
    labels = level_labels
    for level in count(1):
        if gain < tolerance:
            return _optimize_modularity(
                adjacency, labels, total_weight, tolerance, "final"
            )[0].select("node", "community")
        graph = materialize(_contract_graph(graph, level_labels))
        nodes = materialize(_init_singleton_communities(graph))
        level_labels, gain = _optimize_modularity(
            _build_adjacency_lists(graph, nodes),
            nodes,
            total_weight,
            tolerance,
            f"level {level}",
        )
        parent_labels = level_labels.select(col("node").alias("part"), "community")
        labels = materialize(
            skew_join(
                labels.withColumnRenamed("community", "part"), parent_labels, ["part"]
            ).drop("part")
        )
