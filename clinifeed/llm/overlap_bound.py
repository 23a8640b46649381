"""An exact overlap bound that avoids all-pairs comparison of documents sharing a template.

Texts that share a long passage hash to the same buckets without reaching the similarity threshold.
However, texts in different components can only overlap in shingles that occur in multiple
components, and those can be counted in linear time.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinifeed.llm.batches import iter_chunks, flatten_bytes
from clinifeed.llm.lookups import join_lookup
from clinifeed.sources.workspace import materialize


def filter_by_overlap_bound(
    pools: DataFrame, sets: DataFrame, percent: int, folder: str
) -> DataFrame:
    """Return the rows that could reach the similarity threshold with another component in their pool.

    ``pools`` has ``host``, ``node``, ``component`` and ``n_shingles``; ``sets`` has each node's
    packed ``shingles``. The intersection size is at most the node's shared shingle count. The union
    size is at least its set size plus the minimum that any candidate in the pool must add.
    """
    size = F.col("n_shingles")
    shared = F.col("shared")
    with_counts = join_lookup(
        pools, _count_shared_shingles(pools, sets, folder), "node"
    )
    candidates = materialize(with_counts.filter(100 * shared >= percent * size), folder)
    pool_minimums = candidates.groupBy("host").agg(
        F.min(size).alias("smallest"), F.min(size - shared).alias("least_private")
    )
    with_minimums = join_lookup(
        candidates, materialize(pool_minimums, folder), "host", spread_by="node"
    )
    min_added = F.greatest("least_private", F.col("smallest") - shared)
    return with_minimums.filter(100 * shared >= percent * (size + min_added)).select(
        pools.columns
    )


def _count_shared_shingles(pools: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """Count shingles ``shared`` with another component per ``node``, omitting nodes with none."""
    nodes = materialize(pools.select("node", "component").distinct(), folder)
    shingles = join_lookup(sets, nodes, "node").mapInArrow(
        _explode_shingles, "node long, component long, hash long"
    )
    shared_flags = shingles.groupBy("hash").agg(
        (F.min("component") < F.max("component")).alias("spread")
    )
    shared_hashes = materialize(shared_flags.filter("spread").select("hash"), folder)
    by_node = join_lookup(shingles, shared_hashes, "hash", spread_by="node").groupBy(
        "node"
    )
    return materialize(by_node.agg(F.count("*").alias("shared")), folder)


def _explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "shingles"):
        data, offsets = flatten_bytes(chunk["shingles"])
        hashes = data.view(np.int64)
        row_indices = np.repeat(
            np.arange(chunk.num_rows), np.diff(offsets) // hashes.itemsize
        )
        exploded = chunk.select(["node", "component"]).take(row_indices)
        yield exploded.append_column("hash", pa.array(hashes))
