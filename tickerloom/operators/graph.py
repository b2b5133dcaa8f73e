"""Iterative graph algorithms implemented with joins and aggregations.

Adjacency lists are never collected. Each step aggregates neighbours with `min` or `sum`, which are
partially aggregated before the shuffle, so high-degree nodes do not cause skew. Each pass is
checkpointed to the shared scratch directory, which truncates the lineage and limits recomputation
after an executor failure to one pass. The previous checkpoint is then deleted.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
)

from tickerloom.execution import materialize, next_pass
from tickerloom.operators.joins import lookup_join

_RANK_STEPS_PER_PASS = 4
_UNIQUE_GROUP_ID_SQL = "-1 - monotonically_increasing_id()"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by the component's minimum node.

    `edges` has two node columns. The result omits isolated nodes and each component's minimum
    node. Uses the alternating large-star/small-star algorithm (Kiveris et al., 2014), whose number
    of passes is roughly logarithmic in the length of the longest chain.
    """
    current_edges = materialize(
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = next_pass(
            current_edges, _small_star(_large_star(current_edges))
        )
    return current_edges.toDF("node", "component")


def label_components(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add `component` and `component_size` to a DataFrame with one row per node.

    An isolated node forms its own component.
    """
    components = connected_components(edges).withColumnRenamed("node", node)
    sizes = components.groupBy("component").agg(
        (count("*") + 1).alias("component_size")
    )
    labelled = nodes.join(components, node, "left").withColumn(
        "component", coalesce("component", node)
    )
    return lookup_join(labelled, sizes, "component", "left").fillna(
        {"component_size": 1}
    )


def page_rank(
    groups: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank (`node`, `centrality`), treating nodes in a group as adjacent.

    `groups` has an array of two or more nodes and the weight it contributes to each pair of them.
    Scores propagate from nodes to groups and back, so pairwise edges are never generated. On an
    undirected graph the iteration's eigenvalues are real, so a momentum term (second-order
    Richardson) is safe and reduces the step count to under a third. Iteration stops when no
    score's relative change exceeds `tolerance`.
    """
    if not 0 <= damping < 1 or tolerance < 1e-12:
        raise ValueError(
            "PageRank converges only for 0 <= damping < 1 and tolerance >= 1e-12"
        )
    exploded_groups = materialize(
        groups.toDF("nodes", "weight")
        .withColumn("group_id", monotonically_increasing_id())
        .withColumn("others", size("nodes") - 1)
    ).withColumn("node", explode("nodes"))
    totals = exploded_groups.groupBy("node").agg(
        expr("sum(weight * others) AS strength"), F.sum("weight").alias("own_weight")
    )
    # Add a singleton group per node. It cancels the node's contribution to its own score and
    # carries its state forward, so each step reads the state only once.
    members = materialize(
        lookup_join(exploded_groups, totals, "node")
        .selectExpr("node", "group_id", "weight", "strength", "false AS is_own")
        .union(
            totals.selectExpr(
                "node", _UNIQUE_GROUP_ID_SQL, "-own_weight", "strength", "true"
            )
        )
    )

    # Scores average 1 rather than sum to 1, so the steps do not need the node count.
    checkpoint = state = members.filter("is_own").selectExpr(
        "node", "1D AS score", "1D AS before"
    )
    has_converged = False
    while not has_converged:
        for _ in range(_RANK_STEPS_PER_PASS):
            state = _page_rank_step(members, state, damping)
        checkpoint = state = next_pass(checkpoint, state)
        delta = F.abs(state.score - state.before)
        has_converged = state.filter(delta > tolerance * state.score).isEmpty()
    total_score = state.agg(F.sum("score")).scalar()
    return state.select("node", (col("score") / total_score).alias("centrality"))


def multi_source_bfs(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search, treating nodes in a group as adjacent.

    Args:
        memberships: Two columns: a group and one of its nodes. The search traverses from nodes to
            groups and back, so pairwise edges are never generated.
        origins: One column of distinct source nodes.

    Returns:
        Each reachable `node` with its distance in `hops` and the minimum `origin` at that distance.
    """
    members = materialize(memberships.toDF("group_id", "node"))
    visited = materialize(
        origins.toDF("node").selectExpr("node", "0 AS hops", "node AS origin")
    )
    for hops in itertools.count():
        frontier = visited.filter(col("hops") == hops)
        if frontier.isEmpty():
            return visited
        frontier_by_group = lookup_join(members, frontier, "node").groupBy("group_id")
        groups = frontier_by_group.agg(F.min("origin").alias("origin"))
        neighbours = lookup_join(members, groups, "group_id").select(
            "node", lit(hops + 1), "origin"
        )
        shortest = (
            visited.union(neighbours)
            .groupBy("node")
            .agg(expr("min(struct(hops, origin)) best"))
        )
        visited = next_pass(visited, shortest.select("node", "best.*"))


def _page_rank_step(members: DataFrame, state: DataFrame, damping: float) -> DataFrame:
    """Compute each node's updated `score`, keeping the previous score in `before`.

    Both joins use a shuffle, because a broadcast would send the graph through the driver on every
    step.
    """
    group_scores = lookup_join(members, state.hint("shuffle_hash"), "node").groupBy(
        "group_id"
    )
    group_scores = group_scores.agg(
        expr("sum(score / strength) AS pool"),
        *(
            expr(f"max(if(is_own, {name}, NULL)) AS {name}")
            for name in ("score", "before")
        ),
    )
    base_score = 1 - damping + damping * expr("sum(weight * pool)")
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    prev = F.max("before")
    return (
        lookup_join(members, group_scores.hint("shuffle_hash"), "group_id")
        .groupBy("node")
        .agg(
            (prev + momentum * (base_score - prev)).alias("score"),
            F.max("score").alias("before"),
        )
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's smallest lower neighbour, if any."""
    parents = _find_min_neighbours(edges).toDF("low", "least")
    return lookup_join(edges, parents, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    return (
        lookup_join(edges, _find_min_neighbours(edges), "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        expr("any(is_high) AND count(*) > 1 AS is_unsettled")
    )
    return node_flags.filter("is_unsettled").isEmpty()
