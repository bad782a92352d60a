"""Iterative graph algorithms. Each iteration is materialized, so losing an executor recomputes at most one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from soundmart.operators.joins import lookup
from soundmart.operators.skew import HotKeys
from soundmart.scratch import materialize, staged, successive_stages


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`, identified by a representative node.

    Each iteration contracts every node into its lowest-ranked neighbour and drops the resulting self-loops. Ranking by
    a reseeded hash shrinks any graph by a constant fraction, so even a chain converges in O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Alternate iterations rank by id
    instead, which collapses a star centred on its minimum id in one step. Nodes with only self-loops are excluded.
    """
    contractions = []
    components = edges.select("a", "b").toDF("node", "component").limit(0)
    with successive_stages() as stage:
        edges = stage(_distinct_edges(edges, "a", "b"))
        while not edges.isEmpty():
            mapping = _find_min_neighbours(edges, iteration=len(contractions))
            edges = edges.withColumn("edge", xxhash64("a", "b"))
            hot_keys = HotKeys(edges, "a", "b", spread_by="edge")
            for end in ("a", "b"):
                edges = lookup(
                    edges,
                    mapping.toDF("node", f"merged_{end}"),
                    {end: "node"},
                    spread_by=hot_keys,
                )
            edges = stage(_distinct_edges(edges, "merged_a", "merged_b"))
            contractions.append(mapping)

    for mapping in reversed(contractions):
        resolved = lookup(
            mapping,
            components.toDF("merged", "final"),
            {"component": "merged"},
            spread_by="node",
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _distinct_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (
        edges.filter(col(a) != col(b))
        .select(least(a, b).alias("a"), greatest(a, b).alias("b"))
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` to a `component`: the lowest-ranked node among itself and its neighbours."""

    def rank(node_col: str) -> Column:
        return xxhash64(lit(iteration), node_col) if iteration % 2 else col(node_col)

    min_endpoint = when(rank("a") < rank("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(
            min_by("offer", rank("offer")).alias("component")
        )
    )


def bipartite_pagerank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_iterations: int = 200,
) -> DataFrame:
    """Compute item PageRank for an item -> member -> item random walk on a bipartite graph.

    `links` holds distinct (`item`, `member`) pairs. Returns each `item` with its `members` count and its `score`,
    whose relative error is within `tolerance`.

    Walking through the members avoids generating item pairs. The walk is reversible, so the scores solve a symmetric
    linear system, and the conjugate gradient method needs far fewer passes than power iteration. The Chronopoulos and
    Gear (1989) variant takes one walk step and one aggregation per pass. Each item's state holds its `score`, its
    `residual`, the search `direction`, and the `effect` of that direction on the residual.
    """
    with staged(links) as links, successive_stages() as stage:
        return materialize(
            _solve_ranks(links, stage, damping, tolerance, max_iterations)
        )


def _solve_ranks(
    links: DataFrame,
    stage: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    links = links.withColumn("link", xxhash64("item", "member"))
    hot_keys = HotKeys(links, "item", "member", spread_by="link")
    state = links.groupBy("item").agg(count("*").alias("members"))
    state = state.withColumns(
        {
            "residual": lit(1.0),
            **dict.fromkeys(("score", "direction", "effect"), lit(0.0)),
        }
    )
    score, residual, response, members = map(
        col, ("score", "residual", "response", "members")
    )
    solver_metrics = (
        count("*"),
        F.max(F.abs(residual)),
        F.sum(residual * residual / members),
        F.sum(residual * response / members),
    )

    previous_norm = step = None
    for _ in range(max_iterations):
        propagated = state.join(_propagate_residuals(links, state, hot_keys), "item")
        state = stage(
            propagated.withColumn(
                "response", residual - damping * col("received")
            ).drop("received")
        )
        num_items, max_residual, norm, curvature = state.agg(*solver_metrics).first()
        if not num_items or max_residual <= tolerance:
            return state.select(
                "item",
                "members",
                (score * ((1 - damping) / max(num_items, 1))).alias("score"),
            )

        momentum = norm / previous_norm if previous_norm else 0.0
        step = (
            norm / (curvature - momentum * norm / step)
            if previous_norm
            else norm / curvature
        )
        previous_norm = norm
        state = state.withColumns(
            {
                "direction": residual + momentum * col("direction"),
                "effect": response + momentum * col("effect"),
            }
        ).withColumns(
            {
                "score": score + step * col("direction"),
                "residual": residual - step * col("effect"),
            }
        )
    raise ArithmeticError(
        f"The ranks did not settle within {max_iterations} iterations"
    )


def _propagate_residuals(
    links: DataFrame, state: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Distribute residuals evenly from items to members and back, returning the total `received` per item."""
    outflow = lookup(
        links,
        state.selectExpr("item", "residual / members AS share"),
        ["item"],
        spread_by=hot_keys,
    )
    inflow = lookup(
        links,
        outflow.groupBy("member").agg(avg("share").alias("share")),
        ["member"],
        spread_by=hot_keys,
    )
    return inflow.groupBy("item").agg(F.sum("share").alias("received"))
