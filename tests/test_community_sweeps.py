"""A community detection sweep shuffles edges once, and salting a hub node does not change its best community."""

import re
from itertools import permutations

from spinmart.operators import communities
from spinmart.scratch import materialize
from tests.support import columns, get_physical_plan, collect_sorted_rows


def compute_initial_choices(spark):
    cliques = [range(start, start + 4) for start in range(1, 41, 4)] + [
        (0, node) for node in range(1, 41)
    ]
    pairs = [pair for clique in cliques for pair in permutations(clique, 2)]
    edges = columns(spark, "src dst weight", [(*pair, 1) for pair in pairs])
    nodes = materialize(communities._init_singleton_communities(edges))
    return communities._find_best_communities(
        communities._build_adjacency_lists(edges, nodes), nodes, float(len(pairs))
    )


def test_sweep_shuffles_edges_once(spark, no_broadcast):
    plan_above_scan, _ = get_physical_plan(compute_initial_choices(spark)).split(
        "Scan ExistingRDD", 1
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan_above_scan) == ["node"]


def test_salting_a_hub_does_not_change_its_best_community(spark, monkeypatch):
    unsalted_rows = compute_initial_choices(spark).drop("piece").collect()
    monkeypatch.setattr(communities, "_PIECE_DEGREE", 5)
    salted_df = materialize(compute_initial_choices(spark).drop("piece"))
    assert len(collect_sorted_rows(salted_df.select("node"))) > len(unsalted_rows) == 41
    assert sorted(communities._merge_salted_hubs(salted_df).collect()) == sorted(
        unsalted_rows
    )
