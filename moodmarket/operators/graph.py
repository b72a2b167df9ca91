"""PageRank and connected components of an undirected graph.

A graph consists of `nodes` (a unique string `node`) and `edges` (`a`, `b`, with each pair of nodes at most once).
Both algorithms use iterative joins regardless of graph size and materialize each iteration to shared storage.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from moodmarket.sources.location import materialize_to_parquet


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute each node's degree (`neighbors`) and weighted PageRank `score`. Each edge `weight` must be positive.

    A node distributes its score in proportion to its edge weights, or uniformly to all nodes if it is isolated.

    Before normalization, a node's score is its strength (weighted degree) times its `share`, where
    `strength * share - damping * sum(weight * neighbor's share) = 1`. This system is symmetric, so the conjugate
    gradient method solves it with far fewer joins than power iteration. It stops at a relative residual of `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"the damping must be at least 0 and below 1, not {damping}")
    directed_edges = materialize_to_parquet(_symmetrize_edges(edges, "weight"))
    degrees = directed_edges.groupBy("node").agg(
        F.count("*").alias("neighbors"), F.sum("weight").alias("strength")
    )
    initial_values = {"share": 0.0, "residual": 1.0, "direction": 0.0, "effect": 0.0}
    state = nodes.join(degrees, "node", "left").fillna({"neighbors": 0, "strength": 1})
    state = materialize_to_parquet(
        state.withColumns(
            {name: F.lit(value) for name, value in initial_values.items()}
        )
    )
    share, residual, direction, effect, strength = map(
        F.col, [*initial_values, "strength"]
    )
    alpha, beta, initial_error = 0.0, 0.0, None
    while True:
        updated = state.withColumns(
            {"share": share + alpha * direction, "residual": residual - alpha * effect}
        )
        updated = updated.withColumn(
            "direction", residual / strength + beta * direction
        )
        messages = directed_edges.join(
            updated.select(F.col("node").alias("source"), "direction"), "source"
        )
        inflow = messages.groupBy("node").agg(
            F.sum(direction * F.col("weight")).alias("inflow")
        )
        matvec = strength * direction - damping * F.coalesce("inflow", F.lit(0.0))
        updated = (
            updated.join(inflow, "node", "left")
            .withColumn("effect", matvec)
            .drop("inflow")
        )
        sums = Observation()
        products = [
            residual * residual / strength,
            direction * effect,
            effect * effect / strength,
        ]
        state = materialize_to_parquet(
            updated.observe(sums, F.array(*map(F.sum, products)).alias("sums"))
        )
        error, curvature, matvec_norm_sq = sums.get["sums"]
        initial_error = initial_error or error
        if not error or error <= tolerance**2 * initial_error:
            break
        alpha = error / curvature
        beta = alpha * alpha * matvec_norm_sq / error - 1
    total = state.agg(F.sum(strength * share)).scalar()
    return state.select("node", "neighbors", (strength * share / total).alias("score"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with `component`, the smallest node ID in its connected component.

    Each iteration points every component at its smallest neighbor and halves path lengths by pointer jumping.
    """
    directed_edges = materialize_to_parquet(_symmetrize_edges(edges))
    labels = nodes.select("node", F.col("node").alias("component"))
    while True:
        messages = directed_edges.join(labels.toDF("source", "offer"), "source").join(
            labels, "node"
        )
        min_labels = messages.groupBy(F.col("component").alias("node")).agg(
            F.min("offer").alias("offer")
        )
        pointers = labels.join(min_labels, "node", "left").select(
            "node", F.least("component", "offer")
        )
        updated = materialize_to_parquet(
            labels.join(pointers.toDF("component", "next"), "component")
        )
        labels = updated.select("node", F.col("next").alias("component"))
        if updated.filter(F.col("next") != F.col("component")).isEmpty():
            return labels


def _symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("source", "node"), *extra_cols
    )
