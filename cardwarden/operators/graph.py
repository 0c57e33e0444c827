"""Connected components, shortest paths and PageRank on undirected graphs.

A graph is a DataFrame of edges with the columns ``a`` and ``b``. Any node may have a very high
degree, so per-node results are computed by aggregation and joined back with salting. Each iteration
is materialized to the shared working directory to truncate the query plan and tolerate executor
loss.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush
from itertools import count, cycle, islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from cardwarden.operators.skew import find_hot_keys, spread_join
from cardwarden.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of edges that safely fit in one task's memory.
EDGES_PER_TASK = 1_000_000

_RELAX_INPUT_COLUMNS = ("node", "neighbour", "distance", "seed")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) as (node, neighbour)")


def _rebatch_frames(
    frames: Iterator[pd.DataFrame], max_rows: int
) -> Iterator[pd.DataFrame]:
    """Regroup a task's batches into frames of at most ``max_rows`` rows."""
    buffer = []
    for frame in frames:
        for start in range(0, len(frame), max_rows):
            chunk = frame.iloc[start : start + max_rows]
            if sum(map(len, buffer)) + len(chunk) > max_rows:
                yield pd.concat(buffer)
                buffer = []
            buffer.append(chunk)
    if buffer:
        yield pd.concat(buffer)


def _find_local_roots(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node in a batch of edges to its lowest-ranked connected node, using union-find."""
    endpoints = np.concatenate([edges["a"], edges["b"]])
    ranks = np.concatenate([edges["a_rank"], edges["b_rank"]])
    nodes = pd.Index(pd.unique(endpoints[np.argsort(ranks, kind="stable")]))
    a, b = nodes.get_indexer(endpoints).reshape(2, -1)
    parent = np.arange(len(nodes))
    while (roots_differ := parent[a] != parent[b]).any():
        left = parent[a[roots_differ]]
        right = parent[b[roots_differ]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pd.DataFrame({"node": nodes, "leader": nodes[parent]})


def _contract_graph(edges: DataFrame, edges_per_task: int) -> list[DataFrame]:
    """Return a ``node`` to ``component`` mapping per iteration, each over the previous components.

    Implements randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration assigns new
    random ranks and maps every node to the lowest-ranked node known to be connected to it. The
    resulting groups become the nodes of the next, smaller graph. The expected number of iterations
    is logarithmic, even for a path graph. Each task first merges its own edges locally, and
    partitions are coalesced as the graph shrinks, which eliminates most iterations.
    """

    def find_partition_roots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(_find_local_roots, _rebatch_frames(frames, edges_per_task))

    node_type = dict(edges.dtypes)["a"]
    contractions = []
    edge_count = edges.count()
    for iteration in count():
        rank_exprs = [
            f"xxhash64({iteration}, {endpoint}) as {endpoint}_rank" for endpoint in "ab"
        ]
        components = materialize(
            edges.selectExpr("a", "b", *rank_exprs)
            .coalesce(edge_count // edges_per_task + 1)
            .mapInPandas(find_partition_roots, f"node {node_type}, leader {node_type}")
            .groupBy("node")
            .agg(expr(f"min_by(leader, xxhash64({iteration}, leader)) as component")),
            "groups",
        )
        contractions.append(components)
        hot_keys = find_hot_keys(a=edges, b=edges)
        for endpoint in "ab":
            edges = spread_join(
                edges,
                components.toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                "a, b",
                hot_keys,
                "inner",
            )
        cross_component_edges = edges.where("new_a != new_b").selectExpr(
            "least(new_a, new_b) as a", "greatest(new_a, new_b) as b"
        )
        edges = materialize(cross_component_edges.distinct(), "edges")
        if not (edge_count := edges.count()):
            return contractions


def _build_lineages(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Return each ``node`` with its ``lineage``: its contraction groups, coarsest first."""

    def extend_lineage(coarse: DataFrame, fine: DataFrame) -> DataFrame:
        joined = spread_join(
            fine, coarse.toDF("component", "above"), "component", "node"
        )
        lineage_sql = "array_append(nvl(above, array()), component) as lineage"
        return materialize(joined.selectExpr("node", lineage_sql), "groups")

    coarsest, *finer = reversed(_contract_graph(edges, edges_per_task))
    return reduce(
        extend_lineage,
        finer,
        coarsest.selectExpr("node", "array(component) as lineage"),
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every ``node`` with its ``component``, identified by one of its member nodes."""
    return _build_lineages(edges, edges_per_task).selectExpr(
        "node", "lineage[0] as component"
    )


def _relax_edges(links: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm on one block from the known distances; unreached nodes get null."""
    adjacency, frontier = defaultdict(list), set()
    for node, neighbour, distance, seed in zip(
        *(links[c] for c in _RELAX_INPUT_COLUMNS)
    ):
        adjacency[node].append(neighbour)
        if pd.notna(seed):
            frontier.add((int(distance), seed, node))
    frontier, nearest = sorted(frontier), {}
    while frontier:
        distance, seed, node = heappop(frontier)
        if node not in nearest:
            nearest[node] = distance, seed
            for neighbour in adjacency.get(node, ()):
                if neighbour not in nearest:
                    heappush(frontier, (distance + 1, seed, neighbour))
    distances = dict.fromkeys(adjacency, (None, None)) | nearest
    return pd.DataFrame(
        [(node, node in adjacency, *best) for node, best in distances.items()]
    )


def find_nearest_seeds(
    edges: DataFrame, seeds: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``seed`` and the ``distance`` to it.

    Ties go to the smallest seed. Seeds without an edge are omitted.

    Edges are range-partitioned by lineage into blocks of bounded size, which co-locates neighbours
    while still splitting high-degree nodes. Each iteration relaxes the distances within every
    block and takes the minimum per node across blocks. The search converges when no block has used
    a worse value, so a path takes one iteration per block boundary it crosses, not one per edge.
    """
    hot_keys = find_hot_keys(node=symmetrize_edges(edges))
    lineages = _build_lineages(edges, edges_per_task)
    with_lineage = spread_join(
        symmetrize_edges(edges), lineages, "node", "neighbour", hot_keys, "inner"
    )
    # The search stores a block as Python objects, so a block gets a quarter of edges_per_task.
    num_blocks = 8 * edges.count() // edges_per_task + 1
    partitioned = with_lineage.repartitionByRange(
        num_blocks, "lineage", "node", "neighbour"
    )
    links = materialize(
        partitioned.selectExpr("node", "neighbour", "spark_partition_id() block"),
        "links",
    )

    distances = seeds.selectExpr("node", "0 as distance", "node as seed").distinct()
    while True:
        merged = materialize(
            spread_join(links, distances, "node", "neighbour", hot_keys)
            .groupBy("block")
            .applyInPandas(
                _relax_edges, "node string, used boolean, distance int, seed string"
            )
            .selectExpr(
                "node",
                "used",
                "struct(seed is null as unreached, distance, seed) as best",
            )
            .groupBy("node")
            .agg(
                expr("min(best) as best"),
                expr("max(best) filter (where used) as worst_used"),
            ),
            "distances",
        )
        distances = merged.where("not best.unreached").select(
            "node", "best.distance", "best.seed"
        )
        if merged.where("best != worst_used").isEmpty():
            return distances


def index_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each endpoint's ``name`` with its numeric ``node`` ID and materialize the edges."""
    hot_keys = find_hot_keys(a=edges, b=edges)
    for endpoint, other_endpoint in ("ab", "ba"):
        node_ids = nodes.selectExpr(f"name as {endpoint}", "node")
        joined = spread_join(
            edges, node_ids, endpoint, other_endpoint, hot_keys, "inner"
        )
        edges = joined.selectExpr(other_endpoint, f"node as {endpoint}")
    return materialize(edges, "edges")


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run personalised PageRank on a bipartite graph, returning ``node``, ``degree`` and ``score``.

    Edges must be distinct, and no node may occur in both ``a`` and ``b``. The seeds that occur in
    ``a`` share an initial score of 1. At each step, a node distributes the damped fraction of its
    score evenly among its neighbours, and the remainder teleports back to the seeds.

    The score is a weighted sum of the per-step distributions of a random walk from the seeds. The
    walk alternates between sides, so each step traverses edges in one direction only. Nodes are
    mapped to numeric IDs first because every step shuffles the edges.
    """
    seed_flags = seeds.selectExpr("node", "'a' as side", "true as is_seed").distinct()
    nodes = materialize(
        edges.selectExpr("stack(2, a, 'a', b, 'b') as (node, side)")
        .groupBy("node", "side")
        .agg(expr("count(*) as degree"))
        .join(seed_flags, ["node", "side"], "left")
        .withColumns({"name": col("node"), "node": monotonically_increasing_id()}),
        "nodes",
    )
    edges = index_edges(edges, nodes)
    hot_keys = find_hot_keys(a=edges, b=edges)
    seed_nodes = nodes.where("is_seed")
    distributions = [
        seed_nodes.select(
            "node", "degree", lit(1 / max(seed_nodes.count(), 1)).alias("chance")
        )
    ]
    for src, dst in islice(cycle(["ab", "ba"]), steps):
        outgoing = distributions[-1].selectExpr(
            f"node as {src}", "chance / degree as chance"
        )
        incoming = (
            spread_join(edges, outgoing, src, dst, hot_keys, "inner")
            .groupBy(col(dst).alias("node"))
            .agg(expr("sum(chance) as chance"))
        )
        distributions.append(
            materialize(incoming.join(nodes.select("node", "degree"), "node"), "walk")
        )

    weights = [(1 - damping) * damping**step for step in range(steps)] + [
        damping**steps
    ]
    contributions = [
        df.select("node", "degree", col("chance") * w)
        for df, w in zip(distributions, weights)
    ]
    return (
        reduce(
            DataFrame.union,
            contributions,
            nodes.selectExpr("node", "degree", "0D as score"),
        )
        .groupBy("node", "degree")
        .agg(expr("sum(score) as score"))
        .join(nodes.select("node", "name"), "node")
        .selectExpr("name as node", "degree", "score")
    )
