"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.operators.joins import skew_safe_join
from clinifeed.sources.workspace import materialize, materialize_summary


def components(edges: DataFrame, folder: str) -> DataFrame:
    """Label each ``node`` in the edges ``a, b`` with a representative node of its ``component``.

    Each iteration merges every node into its lowest-priority neighbour and drops the resulting
    self-loops. Priorities are rehashed each time, so the graph shrinks by a constant factor
    even along a chain. Every iteration is materialized under ``folder``.
    """
    edges = materialize(edges.filter(F.col("a") != F.col("b")), folder)
    merges = []
    for iteration in count():
        merges.append(materialize(_find_merge_targets(edges, iteration), folder))
        edges = materialize(_contract_edges(edges, merges[-1]), folder)
        if edges.isEmpty():
            break
    labels = merges.pop()
    for merge_targets in reversed(merges):
        final_labels = materialize_summary(labels, folder).toDF("component", "final")
        merged = skew_safe_join(
            merge_targets, final_labels, "component", "left", spread_by="node"
        )
        labels = merged.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    def compute_priority(node: str) -> Column:
        # The first iteration orders by node id, so a star centred on its lowest id collapses fully.
        rank = F.xxhash64(F.lit(iteration), node) if iteration else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node).alias("node"))

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(compute_priority("a"), compute_priority("b")).alias("lower_end"),
    )
    return endpoints.groupBy("node").agg(F.min("lower_end")["node"].alias("component"))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    remapped_a = skew_safe_join(
        edges, targets.toDF("a", "new_a"), "a", "inner", spread_by="b"
    )
    remapped = skew_safe_join(
        remapped_a, targets.toDF("b", "new_b"), "b", "inner", spread_by="a"
    )
    return (
        remapped.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
