"""Shortest paths, PageRank and strongly connected components over one graph per site.

``links`` has the columns site_id, src and dst; a row with a null ``dst`` only declares its node. Nearly all sites
are small enough to be processed in memory by one task after a single shuffle. Graph sizes are computed first, and
sites too large for one task fall back to iterative joins, with each iteration materialized to scratch space.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.operators.groups import fold_groups
from siteloom.operators.joins import skew_join
from siteloom.session import get_max_task_rows
from siteloom.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_and_count,
)

# Edge traversal budget for a task with many origins, in full searches of the largest graph that fits in one task.
_SEARCHES_PER_TASK = 100


def shortest_paths(links: DataFrame, is_origin: Column) -> DataFrame:
    """Return (site_id, origin, node, hops, via) for every node reachable from each origin in one or more hops.

    ``is_origin`` selects origins among the ``src`` nodes. ``via`` is the smallest predecessor of ``node`` on a
    shortest path. An origin on a cycle is reachable from itself.
    """
    edges = links.dropna(subset="dst").select(
        "site_id", "src", "dst", is_origin.alias("is_origin")
    )
    n_origins = F.approx_count_distinct(
        F.when(F.col("is_origin"), F.col("src")), rsd=0.2
    )
    small_graphs, large_graphs = _split_by_size(
        edges,
        "site_id",
        F.count("*") * F.greatest(F.lit(1), n_origins / _SEARCHES_PER_TASK),
    )
    node_type = edges.schema["src"].dataType.simpleString()
    output_ddl = f"origin {node_type}, node {node_type}, hops int, via {node_type}"
    paths = fold_groups(
        small_graphs,
        ["site_id"],
        ["src", "dst", "is_origin"],
        _bfs_in_memory,
        output_ddl,
    )
    return (
        paths
        if large_graphs is None
        else paths.unionByName(_bfs_by_joins(large_graphs))
    )


def page_rank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each declared node's PageRank within its site as (site_id, node, score). Scores sum to 1 per site."""
    small_graphs, large_graphs = _split_by_size(
        links.select("site_id", "src", "dst"), "site_id", F.count("*")
    )
    rank_fn = partial(_page_rank_in_memory, iterations=iterations, damping=damping)
    scores = fold_groups(
        small_graphs,
        ["site_id"],
        ["src", "dst"],
        rank_fn,
        "node bigint, score double",
        order=["src", "dst"],
    )
    return (
        scores
        if large_graphs is None
        else scores.unionByName(_page_rank_by_joins(large_graphs, iterations, damping))
    )


def strongly_connected_components(links: DataFrame) -> DataFrame:
    """Return (node, label) for each declared node. Nodes share a label if and only if they are mutually reachable.

    Node ids must be unique across sites. A graph too large for one task is repeatedly partitioned along component
    boundaries until every subgraph is either labeled or small enough for one task.
    """
    component_dfs = []
    subgraphs = links.select(F.col("site_id").alias("part"), "src", "dst")
    for iteration in count():
        small_graphs, large_graphs = _split_by_size(subgraphs, "part", F.count("*"))
        labels = fold_groups(
            small_graphs,
            ["part"],
            ["src", "dst"],
            _kosaraju_scc,
            "node bigint, label bigint",
        )
        component_dfs.append(labels.drop("part"))
        if large_graphs is None:
            break
        components, subgraphs = _split_by_reachability(large_graphs, iteration)
        component_dfs.append(components)
    return reduce(DataFrame.unionByName, component_dfs)


def _split_by_size(
    links: DataFrame, key: str, size: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split graphs into those that fit in one task and those that do not (None if all fit)."""
    materialized = materialize(links)
    oversized = (
        materialized.groupBy(key)
        .agg(size.alias("size"))
        .where(F.col("size") > get_max_task_rows(links.sparkSession))
    )
    if oversized.isEmpty():
        return materialized, None
    oversized_keys = materialize(oversized)
    return skew_join(materialized, oversized_keys, [key], "left_anti"), materialize(
        skew_join(materialized, oversized_keys, [key], "left_semi")
    )


def _bfs_in_memory(edges: Iterator[tuple]) -> Iterator[tuple]:
    successors, origins = defaultdict(list), set()
    for src, dst, is_origin in edges:
        successors[src].append(dst)
        if is_origin:
            origins.add(src)
    for origin in sorted(origins):
        visited, frontier, hops = set(), [origin], 0
        while frontier:
            hops += 1
            parents = {
                dst: src
                for src in sorted(frontier, reverse=True)
                for dst in successors[src]
                if dst not in visited
            }
            yield from ((origin, dst, hops, src) for dst, src in parents.items())
            visited.update(parents)
            frontier = list(parents)


def _bfs_by_joins(edges: DataFrame) -> DataFrame:
    path_keys = ["site_id", "origin", "node"]
    adjacency = edges.select(
        "site_id", F.col("src").alias("via"), F.col("dst").alias("node"), "is_origin"
    )
    frontier = adjacency.where("is_origin").select(
        "site_id", F.col("via").alias("origin"), "node", "via"
    )
    visited = frontier.withColumn("hops", F.lit(1))
    for hops in count(2):
        neighbors = skew_join(
            frontier.select("site_id", "origin", F.col("node").alias("via")),
            adjacency,
            ["site_id", "via"],
        )
        unvisited = (
            neighbors.groupBy(*path_keys)
            .agg(F.min("via").alias("via"))
            .join(visited, path_keys, "left_anti")
        )
        frontier, frontier_size = materialize_and_count(unvisited)
        if not frontier_size:
            break
        visited = visited.unionByName(frontier.withColumn("hops", F.lit(hops)))
        if hops % 8 == 0:
            visited = materialize(visited)
    return visited


def _page_rank_in_memory(
    links: Iterator[tuple], iterations: int, damping: float
) -> Iterator[tuple]:
    rows = list(links)
    nodes = np.unique([src for src, _ in rows])
    src, dst = np.searchsorted(
        nodes,
        np.array([row for row in rows if row[1] is not None], np.int64)
        .reshape(-1, 2)
        .T,
    )
    n = len(nodes)
    out_degree = np.bincount(src, minlength=n)
    scores = np.full(n, 1 / n)
    for _ in range(iterations):
        incoming_rank = (
            np.bincount(dst, scores[src] / out_degree[src], n)
            + scores[out_degree == 0].sum() / n
        )
        scores = (1 - damping) / n + damping * incoming_rank
    return zip(nodes.tolist(), scores.tolist())


def _page_rank_by_joins(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    degrees = links.groupBy("site_id", "src").agg(F.count("dst").alias("n_links"))
    nodes = materialize(
        skew_join(
            degrees,
            degrees.groupBy("site_id").agg(F.count("*").alias("n")),
            ["site_id"],
        )
    )
    # Dangling nodes keep their null row, so the sum for a null ``dst`` is the rank to redistribute across the site.
    contributes_rank = F.col("dst").isNotNull() | (F.col("n_links") == 0)
    edges = materialize(
        skew_join(links, nodes.drop("n"), ["site_id", "src"]).where(contributes_rank)
    )
    scores = nodes.select("site_id", "src", (1 / F.col("n")).alias("score"))
    checkpoint = IterationCheckpoint()
    for _ in range(iterations):
        contributions = checkpoint.store(
            skew_join(edges, scores, ["site_id", "src"])
            .groupBy("site_id", "dst")
            .agg(
                F.sum(F.col("score") / F.greatest("n_links", F.lit(1))).alias(
                    "received"
                )
            )
        )
        dangling_mass = contributions.where(F.col("dst").isNull()).select(
            "site_id", F.col("received").alias("shared")
        )
        node_contributions = nodes.join(
            contributions.withColumnRenamed("dst", "src"), ["site_id", "src"], "left"
        )
        incoming_rank = F.zeroifnull("received") + F.zeroifnull("shared") / F.col("n")
        score = (1 - damping) / F.col("n") + damping * incoming_rank
        scores = skew_join(
            node_contributions, dangling_mass, ["site_id"], "left"
        ).select("site_id", "src", score.alias("score"))
    return scores.withColumnRenamed("src", "node")


def _kosaraju_scc(links: Iterator[tuple]) -> Iterator[tuple]:
    """Run Kosaraju's algorithm: traverse the transposed graph in the reverse postorder of a forward DFS."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in links:
        successors.setdefault(src, [])
        if dst is not None:
            successors[src].append(dst)
            predecessors[dst].append(src)
    postorder = [node for node, _ in _dfs_postorder(sorted(successors), successors)]
    return _dfs_postorder(postorder[::-1], predecessors)


def _dfs_postorder(roots: list, adjacency: dict) -> Iterator[tuple]:
    """Yield (node, root) pairs in DFS postorder. Consumes the lists in ``adjacency`` in place."""
    visited = set()
    for root in roots:
        stack = [] if root in visited else [root]
        visited.add(root)
        while stack:
            if not adjacency[stack[-1]]:
                yield stack.pop(), root
            elif (node := adjacency[stack[-1]].pop()) not in visited:
                visited.add(node)
                stack.append(node)


def _split_by_reachability(links: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Resolve some components and partition the remaining nodes into smaller subgraphs.

    Nodes get pseudo-random ranks and are labeled with their lowest-ranked descendant (``ahead``) and ancestor
    (``behind``). Nodes in a component share both labels; if both are the same node, they form that node's component.
    """
    edges = links.dropna(subset="dst").select("src", "dst")
    initial_label = F.struct(
        F.xxhash64("src", F.lit(seed)).alias("rank"), F.col("src").alias("id")
    )
    labels = links.where(F.col("dst").isNull()).select(
        F.col("src").alias("node"),
        initial_label.alias("ahead"),
        initial_label.alias("behind"),
    )
    checkpoint, n_changed = IterationCheckpoint(), 1
    while n_changed:
        labels, n_changed = checkpoint.store_counting(
            _propagate_min_labels(labels, edges), F.col("changed")
        )
    is_resolved = F.col("ahead.id") == F.col("behind.id")
    # Hash collisions are harmless: colliding subgraphs are processed together, and no new edges are introduced.
    unresolved = labels.where(~is_resolved).select(
        F.xxhash64("ahead", "behind").alias("part"), F.col("node").alias("src")
    )
    internal_edges = skew_join(
        skew_join(edges, unresolved, ["src"]),
        unresolved.withColumnRenamed("src", "dst"),
        ["part", "dst"],
    )
    components = labels.where(is_resolved).select(
        "node", F.col("ahead.id").alias("label")
    )
    return components, internal_edges.unionByName(unresolved, allowMissingColumns=True)


def _propagate_min_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one step of min-label propagation between neighbors, with pointer jumping to converge faster on chains."""
    candidates = labels.select(
        "node", "ahead", "behind", F.struct("ahead", "behind").alias("before")
    )
    for label_col, receiver_col, sender_col in (
        ("ahead", "src", "dst"),
        ("behind", "dst", "src"),
    ):
        requests = edges.select(
            F.col(receiver_col).alias("node"), F.col(sender_col).alias("giver")
        ).unionByName(labels.select("node", F.col(label_col)["id"].alias("giver")))
        messages = skew_join(
            requests, labels.select(F.col("node").alias("giver"), label_col), ["giver"]
        )
        candidates = candidates.unionByName(
            messages.drop("giver"), allowMissingColumns=True
        )
    min_labels = candidates.groupBy("node").agg(
        *[F.min(name).alias(name) for name in ("ahead", "behind", "before")]
    )
    return min_labels.select(
        "node",
        "ahead",
        "behind",
        (F.struct("ahead", "behind") != F.col("before")).alias("changed"),
    )
