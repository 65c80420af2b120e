"""Graph algorithms over ``(src, dst)`` edge tables.

Any node may be a hub with a large share of all edges, so no step collects a node's neighbours into one row or pairs
them with each other. Every loop checkpoints its state.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit

from wordkin.operators.grouping import top_per_group
from wordkin.operators.partitioning import splittable, num_tasks_for_items
from wordkin.sources.scratch import materialize

ITERATIONS_PER_CHECKPOINT = 5
MAX_UNION_PARTS = 32
EDGES_TO_RANK = 100_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``. Each component is labelled by its smallest node, which gets no row of its own.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected components in MapReduce and beyond"
    (2014), which never add edges and shrink even a long chain in a logarithmic number of passes.
    """
    oriented = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )
    oriented = materialize(oriented.distinct())
    while not _is_star_forest(oriented):
        neighbours = symmetrize_edges(oriented)
        min_neighbours = neighbours.groupBy(col("src").alias("node")).agg(
            expr("least(min(dst), min(src)) AS lowest")
        )
        large_star = oriented.join(
            splittable(min_neighbours), col("dst") == col("node")
        ).selectExpr("src", "lowest AS dst")
        large_star = materialize(large_star.distinct())
        small_star = large_star.join(
            splittable(large_star.groupBy("src").agg(F.min("dst").alias("lowest"))),
            "src",
        )
        oriented = materialize(
            small_star.selectExpr(
                "if(dst = lowest, src, dst) AS src", "lowest AS dst"
            ).distinct()
        )
    return oriented.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    nodes = (
        symmetrize_edges(edges)
        .groupBy("src")
        .agg(expr("any(dst < src) AND count(*) > 1 AS inner"))
    )
    return nodes.filter(col("inner")).isEmpty()


def greedy_matching(edges: DataFrame) -> DataFrame:
    """Greedily match distinct ``(src, dst, weight)`` edges by descending weight, breaking ties by endpoints.

    Each pass selects the edges guaranteed to be in the matching and removes all edges that share a node with them.
    Each task ranks at most about ``EDGES_TO_RANK`` edges.
    """
    remaining = materialize(edges.select("src", "dst", "weight"))
    match_parts = [remaining.limit(0)]
    while n_edges := remaining.count():
        n_tasks = num_tasks_for_items(edges.sparkSession, n_edges, EDGES_TO_RANK)
        matches = _find_guaranteed_matches(
            remaining.repartition(n_tasks) if n_edges > EDGES_TO_RANK else remaining
        )
        match_parts.append(matches)
        if len(match_parts) > MAX_UNION_PARTS:
            match_parts = [
                materialize(reduce(DataFrame.union, match_parts).hint("rebalance"))
            ]
        matched_nodes = matches.selectExpr("explode(array(src, dst))")
        remaining = remaining.join(matched_nodes.toDF("dst"), "dst", "left_anti").join(
            matched_nodes.toDF("src"), "src", "left_anti"
        )
        remaining = materialize(remaining)
    return reduce(DataFrame.union, match_parts)


def _find_guaranteed_matches(edges: DataFrame) -> DataFrame:
    """Return edges with no higher-ranked adjacent edge, plus every second edge of the chains rooted at them.

    An edge with exactly one higher-ranked adjacent edge is matched if and only if that edge is not. Pointer jumping
    follows these dependencies, doubling its stride each time, so a chain resolves in a logarithmic number of steps.
    """
    endpoints = edges.selectExpr(
        "explode(array(src, dst)) AS node", "struct(-weight AS cost, src, dst) AS edge"
    )
    chains = materialize(
        top_per_group(endpoints, ["node"], ["edge"], 2)
        .withColumn(
            "earlier", lag("edge").over(Window.partitionBy("node").orderBy("edge"))
        )
        .groupBy("edge")
        .agg(
            F.max("earlier").alias("earlier"),
            expr("count(*) = 2 AND count(earlier) < 2 AS is_chained"),
        )
        .filter(col("is_chained"))
        .selectExpr("edge", "earlier", "earlier IS NOT NULL AS opposite")
    )
    while not chains.filter("earlier IS NOT NULL").isEmpty():
        # The inner join drops edges that depend on an unresolved edge, deferring them to a later pass.
        jumps = chains.alias("near").join(
            chains.alias("far"), expr("coalesce(near.earlier, near.edge) = far.edge")
        )
        parity_sql = "near.opposite != (far.opposite AND near.earlier IS NOT NULL)"
        chains = materialize(
            jumps.selectExpr("near.edge", "far.earlier", f"{parity_sql} AS opposite")
        )
    return chains.filter("NOT opposite").selectExpr(
        "edge.src", "edge.dst", "-edge.cost AS weight"
    )


def distances(edges: DataFrame, pairs: DataFrame, max_hops: int) -> DataFrame:
    """Return ``(src, dst, hops)`` for the distinct ``pairs`` whose undirected distance is at most ``max_hops``.

    Each pair is expanded from its lower-degree endpoint: its distance is one more than the shortest distance from any
    of that endpoint's neighbours. Subproblems are deduplicated, so a hub's neighbours are visited only when both
    endpoints are hubs, and then only once.
    """
    adjacency = materialize(symmetrize_edges(edges).distinct())
    degrees = materialize(adjacency.groupBy("src").agg(count("*").alias("degree")))

    def compute_hops(pending_pairs: DataFrame, remaining_hops: int) -> DataFrame:
        one_hop = pending_pairs.join(adjacency, ["src", "dst"], "left_semi").withColumn(
            "hops", lit(1)
        )
        if remaining_hops == 1:
            return one_hop
        frontier = (
            pending_pairs.join(adjacency, ["src", "dst"], "left_anti")
            .join(degrees, "src")
            .join(degrees.toDF("dst", "dst_degree"), "dst")
            .selectExpr(
                "struct(src, dst) AS pair", "if(degree <= dst_degree, src, dst) AS src"
            )
            .join(adjacency, "src")
            .withColumn("goal", expr("if(src = pair.src, pair.dst, pair.src)"))
            .selectExpr("pair", "least(dst, goal) AS src", "greatest(dst, goal) AS dst")
        )
        if remaining_hops == 2:
            resolved = compute_hops(frontier, 1)
        else:
            frontier = materialize(frontier)
            resolved = frontier.join(
                compute_hops(
                    materialize(frontier.select("src", "dst").distinct()),
                    remaining_hops - 1,
                ),
                ["src", "dst"],
            )
        multi_hop = resolved.groupBy("pair.src", "pair.dst").agg(
            (F.min("hops") + 1).alias("hops")
        )
        return materialize(one_hop.unionByName(multi_hop))

    pairs = materialize(pairs.select("src", "dst").distinct())
    self_pairs = pairs.filter("src = dst").withColumn("hops", lit(0))
    return (
        self_pairs.unionByName(compute_hops(pairs.filter("src != dst"), max_hops))
        if max_hops > 0
        else self_pairs
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank as ``(node, score)``. Dangling nodes distribute their score evenly over all nodes.

    Every node with an incoming edge must have an outgoing edge, as in any graph of matches. Dangling nodes then hold
    exactly the base score, so their contribution is known without aggregating over the graph in each iteration.
    """
    out_weights = materialize(edges.groupBy("src").agg(F.sum("weight").alias("total")))
    n_nodes = max(nodes.count(), 1)
    n_dangling = n_nodes - out_weights.count()
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    transitions = edges.join(out_weights, "src").selectExpr(
        "src AS node", "dst", "weight / total AS share"
    )
    transitions = materialize(
        transitions.union(nodes.selectExpr("node", "node", "0D")).hint("rebalance")
    )

    base_score = 1 / n_nodes
    scores = nodes.select("node", lit(base_score).alias("score"))
    for iteration in range(1, iterations + 1):
        base_score = (1 - damping + damping * n_dangling * base_score) / n_nodes
        contributions = transitions.join(scores.hint("shuffle_hash"), "node").groupBy(
            col("dst").alias("node")
        )
        scores = contributions.agg(
            (base_score + damping * expr("sum(share * score)")).alias("score")
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores
