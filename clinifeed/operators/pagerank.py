"""Weighted PageRank with a guaranteed relative error bound for every node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinifeed.operators.joins import skew_safe_join
from clinifeed.session import overridden, get_shuffle_partitions
from clinifeed.sources.workspace import cached, materialize, materialize_summary

DAMPING = 0.85
ITERATIONS_PER_CHECK = 8
MAX_CONVERGENCE_CHECKS = 100
EDGES_PER_TASK = 100_000

# Data sizes are known and constant across iterations, so avoid replanning and recompiling each one.
_STABLE_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.codegen.useIdInClassName": False,
}


def pagerank(
    edges: DataFrame,
    folder: str,
    tolerance: float = 1e-3,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute a ``score`` per ``node`` from the edges ``source, target, weight``. Scores sum to 1.

    ``edges`` is read several times and should be materialized. Edges are partitioned once, so
    each iteration shuffles only scores and partially aggregated sums. A node with more than
    ``edges_per_task`` outgoing edges has them split across several slices.
    """
    spark = edges.sparkSession
    num_partitions = min(
        edges.count() // edges_per_task + 2, get_shuffle_partitions(spark)
    )
    materialized_df = materialize(
        _build_transitions(edges, folder, edges_per_task), folder
    )
    with (
        overridden(
            spark,
            {**_STABLE_PLAN_SETTINGS, "spark.sql.shuffle.partitions": num_partitions},
        ),
        cached(
            materialized_df.repartition(num_partitions, "source", "slice")
        ) as transitions,
    ):
        return _iterate_until_converged(transitions, folder, tolerance)


def _build_transitions(edges: DataFrame, folder: str, edges_per_task: int) -> DataFrame:
    """Return each edge's transition probability (``share``), plus an ``own`` self-loop per node."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (source, weight)"
    )
    totals = endpoints.groupBy("source").agg(
        F.sum("weight").alias("given"),
        (F.floor(F.count("weight") / edges_per_task) + 1).alias("slices"),
    )
    nodes = materialize_summary(totals, folder)
    normalized_edges = skew_safe_join(
        edges, nodes, "source", "inner", spread_by="target"
    ).selectExpr(
        "source",
        "pmod(xxhash64(target), slices) AS slice",
        "target",
        "weight / given AS share",
    )
    self_loops = nodes.selectExpr(
        "source",
        "0L AS slice",
        "source AS target",
        "0D AS share",
        "true AS own",
        "given IS NULL AS dead_end",
        "slices",
    )
    return self_loops.unionByName(normalized_edges, allowMissingColumns=True)


def _iterate_until_converged(
    transitions: DataFrame, folder: str, tolerance: float
) -> DataFrame:
    """Iterate until no score changes by more than a fraction of the base score.

    That fraction then bounds each score's relative error, because the limit is the same series
    applied to the base score.
    """
    scores = transitions.filter("own").selectExpr(
        "source AS node", "1D AS score", "slices"
    )
    base_score = 1 - DAMPING
    for _ in range(MAX_CONVERGENCE_CHECKS):
        for _ in range(ITERATIONS_PER_CHECK):
            scores = _run_iteration(transitions, scores, base_score)
        scores = materialize(scores, folder)
        totals = scores.selectExpr(
            "count(*) AS nodes",
            "sum(score) AS score",
            "sum(if(dead_end, score, 0)) AS in_dead_ends",
            "max(abs(score - previous)) AS largest_move",
        ).first()
        # Normalizing the scores to sum to 1 can double their relative error.
        if not totals.nodes or totals.largest_move <= base_score * tolerance / (
            2 + tolerance
        ):
            return scores.select("node", (F.col("score") / totals.score).alias("score"))
        base_score = (
            (1 - DAMPING) * totals.score + DAMPING * totals.in_dead_ends
        ) / totals.nodes
    raise RuntimeError("the scores did not converge")


def _run_iteration(
    transitions: DataFrame, scores: DataFrame, base_score: float
) -> DataFrame:
    explode_slices_sql = "explode(sequence(0L, slices - 1)) AS slice"
    source_scores = scores.selectExpr(
        "node AS source", explode_slices_sql, "score"
    ).hint("shuffle_hash")
    return (
        transitions.join(source_scores, ["source", "slice"])
        .groupBy(F.expr("target AS node"))
        .agg(
            F.expr(f"{base_score}D + {DAMPING}D * sum(score * share) AS score"),
            F.expr("max(score) FILTER (WHERE own) AS previous"),
            F.expr("bool_or(dead_end) AS dead_end"),
            F.expr("max(slices) AS slices"),
        )
    )
