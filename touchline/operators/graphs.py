"""Iterative graph algorithms over edge DataFrames.

Each step is materialized, so query plans stay short and losing an executor costs at most one step.
Joins then run between materialized tables, where adaptive query execution automatically splits the
skewed partitions of high-degree nodes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.frames import union_by_name
from touchline.session import materialize

_ITERATIONS_PER_STEP = 6


def _relabel_nodes(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with the node it was merged into, if any."""
    joined = df.join(node_mapping.toDF(column, "merged_into"), column, "left")
    return joined.withColumn(column, F.coalesce("merged_into", column)).select(
        df.columns
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (a, b) with a representative of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each step every node merges
    into the node with the lowest hash among itself and its neighbours. The graph shrinks by a
    constant factor on average, so even a long chain takes a logarithmic number of steps. Each hash
    function is used for two steps; in the second, a hub is contracted with all its neighbours.
    """
    edges = _simplify_edges(edges)
    node_mappings = []
    while not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative = F.min_by(
            "neighbour", F.xxhash64(F.lit(len(node_mappings) // 2), "neighbour")
        )
        node_mapping = materialize(
            neighbours.groupBy("node").agg(representative.alias("component"))
        )
        node_mappings.append(node_mapping)
        edges = _simplify_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", node_mapping), "b", node_mapping)
        )

    labels = node_mappings.pop() if node_mappings else edges.toDF("node", "component")
    for node_mapping in reversed(node_mappings):
        labels = _relabel_nodes(node_mapping, "component", labels)
    return labels


def breadth_first_search(
    seeds: DataFrame, expand: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return all nodes reachable from the distinct `seeds`, with their minimum number of `hops`.

    `expand` maps a DataFrame of nodes to their neighbours. It may omit nodes that it has already
    returned.
    """
    visited = materialize(seeds.withColumn("hops", F.lit(0).cast("bigint")))
    hops = 0
    while not (
        frontier := visited.filter(F.col("hops") == hops).drop("hops")
    ).isEmpty():
        hops += 1
        reached = union_by_name(
            [visited, expand(frontier).withColumn("hops", F.lit(hops))]
        )
        visited = materialize(
            reached.groupBy(seeds.columns).agg(F.min("hops").alias("hops"))
        )
    return visited


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from the edges (source, target, weight).

    A dangling node (one without outgoing edges) distributes its score evenly across all nodes. The
    dangling mass is computed once per step of several iterations, so those run as one job.
    Iteration stops when the total absolute score change in a step is below `tolerance`.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, got, gave)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.sum("got").alias("weight_in"), F.sum("gave").alias("weight_out")
        )
    )
    is_dangling = F.col("weight_out") == 0
    score = F.col("score")
    num_nodes, num_dangling = nodes.agg(F.count("*"), F.count_if(is_dangling)).first()
    if not num_nodes:
        return nodes.withColumn("score", F.lit(0.0))

    # Add a zero-weight self-loop to each node so that nodes without incoming edges are not dropped.
    outgoing = edges.withColumnRenamed("source", "node").join(nodes, "node")
    transitions = outgoing.selectExpr("node", "target", "weight / weight_out AS share")
    transitions = materialize(transitions.union(nodes.selectExpr("node", "node", "0D")))
    new_score = F.max("even_share") + damping * F.sum(F.col("share") * score)
    update_exprs = (new_score.alias("score"), F.max("even_share").alias("even_share"))

    ranks = nodes.withColumn("score", F.lit(1 / num_nodes))
    dangling_mass = num_dangling / num_nodes
    delta = 1.0
    while delta >= tolerance:
        scores = ranks.withColumn(
            "even_share", F.lit((1 - damping + damping * dangling_mass) / num_nodes)
        )
        for _ in range(_ITERATIONS_PER_STEP):
            contributions = transitions.join(scores.hint("shuffle_hash"), "node")
            scores = (
                contributions.groupBy("target")
                .agg(*update_exprs)
                .withColumnRenamed("target", "node")
            )
        step_scores = materialize(
            ranks.withColumnRenamed("score", "before").join(scores, "node")
        )
        total_score, dangling_mass, delta = step_scores.agg(
            F.sum(score),
            F.sum(F.when(is_dangling, score).otherwise(0.0)) / F.sum(score),
            F.sum(F.abs(score - F.col("before"))),
        ).first()
        ranks = step_scores.withColumn("score", score / total_score).drop(
            "before", "even_share"
        )
    return ranks
