import random
from collections import defaultdict

import pytest

from cardwarden.operators import graph
from cardwarden.operators.graph import (
    connected_components,
    find_nearest_seeds,
    personalized_pagerank,
)
from tests.support import to_multiset, create_df

EDGE_SCHEMA = "a string, b string"


def make_chain_edges(prefix, length):
    return [(f"{prefix}{n:04d}", f"{prefix}{n + 1:04d}") for n in range(length)]


def make_star_edges(hub, num_leaves):
    return [(hub, f"{hub} leaf {n}") for n in range(num_leaves)]


def make_random_edges(num_nodes, num_edges):
    rng = random.Random(3)
    return [
        tuple(f"я{n}" for n in rng.sample(range(num_nodes), 2))
        for _ in range(num_edges)
    ]


def search(edges, seeds):
    """Map each reachable node to (distance, nearest seed) by multi-source BFS; ties go to the smallest seed."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited = frontier = {seed: (0, seed) for seed in seeds if seed in neighbours}
    while frontier:
        candidates = [
            (n, (d + 1, s))
            for node, (d, s) in frontier.items()
            for n in neighbours[node]
        ]
        candidates_desc = sorted(candidates, reverse=True)
        frontier = {
            node: candidate
            for node, candidate in candidates_desc
            if node not in visited
        }
        visited = visited | frontier
    return visited


def test_connected_components_with_small_partitions(spark):
    edges = (
        make_chain_edges("c", 300)
        + make_star_edges("hub", 600)
        + make_random_edges(200, 130)
        + [("self", "self")]
    )
    random.Random(5).shuffle(edges)
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, EDGE_SCHEMA, edges), 60
    ).collect():
        nodes_by_component[component].add(node)

    assert sum(map(len, nodes_by_component.values())) == len(
        {node for edge in edges for node in edge}
    )
    assert all(
        nodes == search(edges, [component]).keys()
        for component, nodes in nodes_by_component.items()
    )


def test_nearest_seeds_match_bfs_for_small_and_large_components(spark):
    edges = (
        make_chain_edges("c", 40)
        + make_random_edges(60, 40)
        + make_star_edges("hub", 200)
        + make_star_edges("unseeded", 200)
    )
    edges += make_chain_edges("t", 3) + [("hub", "t0000"), ("hub leaf 1", "hub leaf 2")]
    seeds = [
        "c0000",
        "c0010",
        "hub leaf 7",
        "hub leaf 3",
        "я1",
        "я2",
        "я30",
        "я30",
        "alone",
    ]
    seeds_df = create_df(spark, "node string", [(seed,) for seed in seeds])
    result_df = find_nearest_seeds(
        create_df(spark, EDGE_SCHEMA, edges), seeds_df, edges_per_task=1000
    )
    assert to_multiset(result_df) == to_multiset(
        (node, *nearest) for node, nearest in search(edges, seeds).items()
    )


def test_nearest_seeds_match_bfs_for_chain_and_hub_spanning_blocks(wide):
    edges = (
        make_chain_edges("c", 400) + make_star_edges("hub", 500) + [("hub", "c0400")]
    )
    seeds = ["c0000", "hub leaf 77"]
    result_df = find_nearest_seeds(
        create_df(wide, EDGE_SCHEMA, edges),
        create_df(wide, "node string", zip(seeds)),
        1200,
    )
    assert to_multiset(result_df) == to_multiset(
        (node, *nearest) for node, nearest in search(edges, seeds).items()
    )


@pytest.mark.parametrize(
    ("seed", "scores"), [("a", [0.625, 0.25, 0.125]), ("alone", [0, 0, 0])]
)
def test_pagerank_scores_after_two_iterations(spark, seed, scores):
    edges_df = create_df(spark, EDGE_SCHEMA, [("a", "b"), ("c", "b")])
    scored_df = personalized_pagerank(
        edges_df, create_df(spark, "node string", [[seed]]), steps=2, damping=0.5
    )
    assert to_multiset(scored_df) == to_multiset(zip("abc", [1, 2, 1], scores))


def test_pagerank_iteration_shuffles_only_numeric_node_ids(spark, monkeypatch):
    left_dfs, original_join = [], graph.spread_join

    def spy_spread_join(left_df, *args):
        left_dfs.append(left_df)
        return original_join(left_df, *args)

    monkeypatch.setattr(graph, "spread_join", spy_spread_join)
    personalized_pagerank(
        create_df(spark, EDGE_SCHEMA, [("a", "b")]),
        create_df(spark, "node string", [["a"]]),
        steps=1,
    )
    assert dict(left_dfs[-1].dtypes) == {"a": "bigint", "b": "bigint"}
