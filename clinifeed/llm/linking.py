"""Connected components of a document graph."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from clinifeed.operators.components import components
from clinifeed.sources.workspace import materialize

# Edges a task processes before flushing its union-find state; takes about a second and 100 MB.
TASK_LINKS = 250_000


def assign_components(edges: DataFrame, folder: str) -> DataFrame:
    """Label each ``node`` in the materialized edge list ``a, b`` with its ``component``.

    A component is identified by one of its nodes. Each partition reduces its edges to star graphs
    with a local union-find, then distributed contraction merges them.
    """
    star_edges = edges.mapInArrow(_union_find, "a bigint, b bigint")
    return materialize(components(star_edges, folder), folder)


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield an edge between each node and the smallest node in its local component.

    The output has the same connectivity as the input.
    """
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    def build_star_edges() -> pa.RecordBatch:
        columns = ([find_root(node) for node in parents], list(parents))
        return pa.record_batch(
            [pa.array(column, pa.int64()) for column in columns], ["a", "b"]
        )

    edge_count = 0
    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
        edge_count += batch.num_rows
        if edge_count >= TASK_LINKS:
            yield build_star_edges()
            parents, edge_count = {}, 0
    yield build_star_edges()
