"""Connected components, shortest paths and PageRank over an edge list (``links``) with bigint node IDs.

Each algorithm iterates joins and aggregations until convergence, using the same code path for any graph size.
A pass runs several steps in one query plan and materializes the result, replacing that of the previous pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscout.kernels.graphs import propose_leaders
from dockscout.operators.frames import materialize_lookup
from dockscout.settings import get_rows_per_task, compute_task_count
from dockscout.storage import IterationStore, materialize, materialize_as_parquet

STEPS_PER_PASS = 6


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return every link in both directions."""
    other_cols = [name for name in links.columns if name not in ("source", "target")]
    return links.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *other_cols
    )


def find_component_representatives(links: DataFrame) -> DataFrame:
    """Map each ``node`` that has a link to a ``leader``, the representative node of its connected component.

    Each pass contracts every node into a connected node with a lower hash, which shrinks any graph by a constant
    factor in expectation (Boegeholz, Brand and Todor, 2020). Links are combined map-side before the shuffle, so a
    high-degree node costs one row per task, and the task count decreases as the graph shrinks.
    """
    spark, contractions = links.sparkSession, []
    with IterationStore(spark) as link_store, IterationStore(
        spark
    ) as contraction_store:
        links = link_store.advance(links.selectExpr("bigint(source)", "bigint(target)"))
        while (link_count := links.count()) or not contractions:
            propose_fn = partial(
                propose_leaders,
                seed=len(contractions),
                at_once=get_rows_per_task(spark),
            )
            candidates = links.mapInArrow(
                propose_fn, "node bigint, leader bigint, lot bigint"
            )
            best_candidates = candidates.groupBy("node").agg(
                F.min_by("leader", "lot").alias("leader")
            )
            representatives = contraction_store.store(
                best_candidates.coalesce(compute_task_count(spark, link_count))
            )
            contractions.append(representatives)
            links = _relabel_nodes(
                _relabel_nodes(links, "source", representatives),
                "target",
                representatives,
            ).where("source != target")
            links = links.selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
            links = link_store.advance(
                links.distinct().coalesce(compute_task_count(spark, link_count))
            )

        representatives = contractions.pop()
        while contractions:
            representatives = _relabel_nodes(
                contractions.pop(), "leader", representatives
            )
        return materialize_as_parquet(representatives, "leaders")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component`` (the lowest ``node`` in the connected component) and ``component_size`` to ``nodes``."""
    labeled_df = materialize(
        _relabel_nodes(
            nodes.withColumn("leader", F.col("node")),
            "leader",
            find_component_representatives(links),
        )
    )
    components = labeled_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return labeled_df.join(materialize_lookup(components), "leader").drop("leader")


def shortest_paths(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the shortest path from any of the ``origins`` (``node``) to each node reachable over directed ``links``.

    Returns ``node``, the minimum total integer ``cost``, the fewest ``steps`` at that cost, and the lowest ``origin``
    with such a path. Each step expands only the frontier: the nodes whose paths improved in the previous step.
    """
    links = materialize_lookup(
        links.selectExpr("source", "target", "bigint(cost) AS added")
    )
    paths = origins.selectExpr(
        "node", "0L AS cost", "0L AS steps", "node AS origin", "true AS improved"
    )
    candidate_paths_sql = """
        stack(2, node, cost, steps, false, target, cost + added, steps + 1, true) AS (node, cost, steps, improved)"""
    with IterationStore(links.sparkSession) as store:
        while True:
            for _ in range(STEPS_PER_PASS):
                paths = (
                    paths.join(links, F.expr("improved AND node = source"), "left")
                    .selectExpr(candidate_paths_sql, "origin")
                    .where("node IS NOT NULL")
                    .groupBy("node")
                    .agg(F.expr("min(struct(cost, steps, origin, improved)) AS best"))
                    .select("node", "best.*")
                )
            paths = store.advance(paths)
            if paths.where("improved").isEmpty():
                return materialize_as_parquet(paths.drop("improved"), "paths")


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from directed links with a ``weight``.

    Dangling nodes teleport uniformly. Scores are proportional to the expected visit counts of random walks that start
    once at every node and terminate instead of teleporting, so no step needs a global sum. Iteration stops when the
    relative change in every node's visit count over one step is at most ``tolerance``.
    """
    links = materialize(links)
    nodes = links.selectExpr("explode(array(source, target)) AS node").distinct()
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("leaving"))
    transitions = links.join(out_weights, "source").selectExpr(
        "source AS node", "target", "weight / leaving AS share"
    )
    # Zero-weight self-loops keep every node in the result, along with its visit counts from earlier steps.
    transitions = materialize_lookup(
        transitions.union(nodes.selectExpr("node", "node", "0d"))
    )

    visit_cols = [f"visits_{step}" for step in range(STEPS_PER_PASS + 1)]
    visits_df = nodes.withColumn(visit_cols[0], F.lit(1 / (1 - damping)))
    with IterationStore(links.sparkSession) as store:
        while True:
            for step in range(1, len(visit_cols)):
                previous_visits = [
                    F.expr(f"max({name}) FILTER (WHERE node = target) AS {name}")
                    for name in visit_cols[:step]
                ]
                current_visits = F.expr(
                    f"1 + {damping}d * sum(share * {visit_cols[step - 1]}) AS {visit_cols[step]}"
                )
                by_target = visits_df.join(transitions, "node").groupBy("target")
                visits_df = by_target.agg(
                    *previous_visits, current_visits
                ).withColumnRenamed("target", "node")
            visits_df = store.advance(visits_df)
            total, max_change = visits_df.selectExpr(
                f"sum({visit_cols[-1]})",
                f"max(abs({visit_cols[-2]} / {visit_cols[-1]} - 1))",
            ).first()
            if not total or max_change <= tolerance:
                return materialize_as_parquet(
                    visits_df.select(
                        "node", (F.col(visit_cols[-1]) / total).alias("score")
                    ),
                    "pagerank",
                )
            visits_df = visits_df.selectExpr(
                "node",
                f"{_extrapolation_sql(visits_df, visit_cols)} AS {visit_cols[0]}",
            )


def _extrapolation_sql(df: DataFrame, step_cols: Sequence[str]) -> str:
    """Return SQL for the reduced rank extrapolation (Eddy, 1979) of the linear iterates in ``step_cols``.

    This is the weighted combination of iterates that minimizes the residual. Falls back to the last iterate unless
    the extrapolation has a smaller residual, so it can save passes but never add one.
    """
    deltas = [f"({after} - {before})" for before, after in pairwise(step_cols)]
    dot_products = df.selectExpr(
        *(f"sum({a} * {b})" for a in deltas for b in deltas)
    ).first()
    gram_matrix = np.array(tuple(dot_products)).reshape(len(deltas), -1)
    weights = np.linalg.solve(
        gram_matrix / gram_matrix.trace() + 1e-14 * np.eye(len(deltas)),
        np.ones(len(deltas)),
    )

    def weighted_sum_sql(terms: Sequence[str]) -> str:
        return " + ".join(
            f"{weight}d * {term}"
            for weight, term in zip(weights / weights.sum(), terms)
        )

    extrapolated_residual, last_residual = df.selectExpr(
        f"sum(abs({weighted_sum_sql(deltas)}))", f"sum(abs{deltas[-1]})"
    ).first()
    return (
        weighted_sum_sql(step_cols[1:])
        if extrapolated_residual < last_residual
        else step_cols[-1]
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmatched nodes unchanged."""
    mapping_df = representatives.selectExpr(f"node AS {column}", "leader AS _next")
    return (
        df.join(mapping_df, column, "left")
        .withColumn(column, F.coalesce("_next", column))
        .drop("_next")
    )
