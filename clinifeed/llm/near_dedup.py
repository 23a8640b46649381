"""Near-duplicate detection: connected components of documents with similar 5-word shingle sets.

Identical sets collapse into one node. LSH banding of their sketches assigns candidates to the same
bucket, and every edge is verified on the full sets, in bounded-size tiles that return only a
spanning forest. The first pass assigns each node to one or two tiles, which connects large groups
at linear cost. The second resolves every bucket that still spans multiple components, so no
candidate is missed. Buckets inflated by templated texts that are not near-duplicates are first
pruned with an exact overlap bound.

Words are split on ASCII whitespace and A to Z are lowercased. A null or blank text has an empty
set and matches nothing. Each group keeps its smallest ``doc_id``, with nulls ordered last. Of
duplicate rows with non-blank text, only one is kept.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.llm.batches import to_binary_array, sizes_to_offsets, iter_chunks
from clinifeed.llm.columns import document_key, text_or_empty
from clinifeed.llm.linking import assign_components
from clinifeed.llm.lookups import broadcast_if_small, filter_by_keys, join_lookup
from clinifeed.llm.overlap_bound import filter_by_overlap_bound
from clinifeed.llm.sketching import (
    compute_band_count,
    compute_band_keys,
    build_shingle_sets,
    group_similar_sets,
)
from clinifeed.sources.workspace import materialize, new_folder, scratch_folder

SIMILARITY_THRESHOLD_PERCENT = 80

# A tile holds one or two blocks, each limited to roughly this many nodes or shingles.
BLOCK_NODES = 128
BLOCK_SHINGLES = 500_000
# A pool's sets are shuffled once per block of guests (nodes outside its host component).
# A pool with more guest blocks than this is considered oversized.
CANDIDATE_BLOCKS = 4

_LINKS_PER_BATCH = 10_000


def find_near_duplicate_groups(
    docs: DataFrame, percent: int = SIMILARITY_THRESHOLD_PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the retained id) and ``kept`` per row.

    Two sets are linked if their Jaccard similarity is at least ``percent`` percent. Other columns
    are ignored.
    """
    return _assign_duplicate_groups(docs, percent).drop("key")


def drop_near_duplicates(
    docs: DataFrame, percent: int = SIMILARITY_THRESHOLD_PERCENT
) -> DataFrame:
    """Return the representative row of each near-duplicate group, with all its columns."""
    keep_flags = _assign_duplicate_groups(docs, percent).groupBy("key")
    keep_flags = keep_flags.agg(
        F.every("kept").alias("all_stay"), F.some("kept").alias("one_stays")
    )
    affected_keys = materialize(
        keep_flags.filter("NOT all_stay"), new_folder(docs.sparkSession, "copies")
    )
    retained_docs = filter_by_keys(
        docs, document_key(), affected_keys.select("key"), wanted=False
    )
    duplicate_keys = affected_keys.filter("one_stays").select("key")
    if duplicate_keys.isEmpty():
        return retained_docs
    return retained_docs.union(
        filter_by_keys(docs, document_key(), duplicate_keys).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _assign_duplicate_groups(docs: DataFrame, percent: int) -> DataFrame:
    spark = docs.sparkSession
    folder = new_folder(spark, "near-copies")
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        document_key().alias("key"),
        text_or_empty().alias("text"),
    )
    sketches = materialize(
        _compute_sketches(texts, compute_band_count(percent)), folder
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "key", "row")
    with scratch_folder(spark) as scratch:
        identical_sets = sketches.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles"
        )
        nodes = identical_sets.agg(
            F.min(sort_key).alias("best"),
            F.count("*").alias("rows"),
            F.first("bands").alias("bands"),
        )
        nodes = materialize(nodes.withColumn("node", F.col("best.row")), scratch)
        labelled = join_lookup(
            nodes, _find_components(nodes, texts, percent, scratch), "node", "left"
        )
        duplicate_nodes = labelled.filter("rows > 1 OR component IS NOT NULL").select(
            "digest", "best", "node", F.coalesce("component", "node").alias("component")
        )
        representatives = duplicate_nodes.groupBy("component").agg(
            F.min("best").alias("best")
        )
        representatives = representatives.selectExpr(
            "component", "best.doc_id AS leader_id", "best.row AS leader"
        )
        assignments = join_lookup(
            duplicate_nodes,
            materialize(representatives, scratch),
            "component",
            spread_by="node",
        )
        assignments = materialize(
            assignments.select("digest", "leader_id", "leader"), folder
        )
    return join_lookup(
        sketches, assignments, "digest", "left", spread_by="row"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(leader IS NULL, doc_id, leader_id) AS component_id",
        "coalesce(row = leader, true) AS kept",
        "key",
    )


def _compute_sketches(texts: DataFrame, bands: int) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = build_shingle_sets(chunk["text"])
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * bands
            columns = {
                "doc_id": chunk["doc_id"],
                "key": chunk["key"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "bands": pa.ListArray.from_arrays(
                    offsets, compute_band_keys(sets, bands).ravel()
                ),
            }
            yield pa.record_batch(columns)

    schema = "doc_id bigint, key string, n_shingles bigint, digest binary, bands array<bigint>"
    return texts.mapInArrow(sketch_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, percent: int, folder: str
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` with at least one edge."""
    members = materialize(_get_bucket_members(nodes, folder), folder)
    candidates = members.groupBy("node", "n_shingles").agg(
        F.min("least_node").alias("host")
    )
    candidates = materialize(candidates, folder)
    keys = filter_by_keys(nodes, F.col("node"), candidates.select("node")).select(
        "best.key", "node"
    )
    sets = materialize(
        _compute_shingles(texts.join(broadcast_if_small(keys), "key")), folder
    )
    edges = materialize(
        _confirmed(_build_sweep_tiles(candidates, folder), sets, percent), folder
    )

    def find_pool_edges(pools: DataFrame) -> DataFrame:
        return materialize(
            _confirmed(_build_covering_tiles(pools), sets, percent), folder
        )

    pools = _add_block_counts(
        _find_unresolved_members(members, assign_components(edges, folder), folder),
        folder,
    )
    is_oversized = F.col("guests") > CANDIDATE_BLOCKS
    edges = edges.union(find_pool_edges(pools.filter(~is_oversized)))
    labels = assign_components(edges, folder)
    oversized_pools = pools.filter(is_oversized)
    if oversized_pools.isEmpty():
        return labels
    pruned_pools = filter_by_overlap_bound(
        _relabel_pools(oversized_pools, labels, folder), sets, percent, folder
    )
    return assign_components(
        edges.union(find_pool_edges(_add_block_counts(pruned_pools, folder))), folder
    )


def _get_bucket_members(nodes: DataFrame, folder: str) -> DataFrame:
    """Return the members of multi-node buckets, deduplicating buckets with identical members."""
    members = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("node").alias("least_node"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    by_membership = buckets.filter("size > 1").groupBy("size", "least_node", "roster")
    distinct_buckets = by_membership.agg(F.min("bucket").alias("bucket")).select(
        "bucket", "least_node"
    )
    return join_lookup(
        members, materialize(distinct_buckets, folder), "bucket", spread_by="node"
    )


def _compute_shingles(texts: DataFrame) -> DataFrame:
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = build_shingle_sets(chunk["text"])
            packed = to_binary_array(
                np.concatenate(sets), sizes_to_offsets(list(map(len, sets)))
            )
            yield pa.record_batch({"node": chunk["node"], "shingles": packed})

    return (
        texts.select("node", "text")
        .distinct()
        .mapInArrow(shingle_batches, "node long, shingles binary")
    )


def _block_count(condition: Column) -> Column:
    n_nodes = F.count_if(condition)
    n_shingles = F.sum(F.when(condition, F.col("n_shingles")))
    return F.ceil(
        F.greatest(n_nodes / BLOCK_NODES, F.least(n_shingles / BLOCK_SHINGLES, n_nodes))
    )


def _build_sweep_tiles(candidates: DataFrame, folder: str) -> DataFrame:
    """Hash each host's nodes into blocks. With multiple blocks, use two salts so they overlap."""
    block_counts = materialize(
        candidates.groupBy("host").agg(_block_count(F.lit(True)).alias("n")), folder
    )
    salt = F.explode(F.sequence(F.lit(0), (F.col("n") > 1).cast("int")))
    salted = join_lookup(candidates, block_counts, "host", spread_by="node").withColumn(
        "deal", salt
    )
    tile = F.xxhash64("host", "deal", F.pmod(F.xxhash64("node", "deal"), "n"))
    return salted.select(tile.alias("tile"), "node", F.col("node").alias("component"))


def _find_unresolved_members(
    members: DataFrame, labels: DataFrame, folder: str
) -> DataFrame:
    """Return the members of multi-component buckets, with the largest component as ``host``.

    Buckets with the same host are pooled to avoid repeating a node's comparisons for every band.
    """
    labelled = join_lookup(members, labels, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    component_sizes = labelled.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.count("*").alias("components"),
        F.max(F.struct("count", "component"))["component"].alias("host"),
    )
    unresolved_buckets = materialize(
        buckets.filter("components > 1").select("bucket", "host"), folder
    )
    pools = join_lookup(labelled, unresolved_buckets, "bucket", spread_by="node")
    return pools.select("host", "node", "component", "n_shingles").distinct()


def _relabel_pools(pools: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Update each ``host`` and ``component`` in the pools to its latest component label."""
    for name in ("host", "component"):
        joined = join_lookup(
            pools, labels.toDF(name, "label"), name, "left", spread_by="node"
        )
        pools = joined.withColumn(name, F.coalesce("label", name)).drop("label")
    return materialize(
        pools.select("host", "node", "component", "n_shingles").distinct(), folder
    )


def _add_block_counts(pools: DataFrame, folder: str) -> DataFrame:
    """Add each pool's block counts for guest nodes (``guests``) and host nodes (``own``)."""
    pools = materialize(pools, folder)
    is_guest = F.col("component") != F.col("host")
    block_counts = pools.groupBy("host").agg(
        _block_count(is_guest).alias("guests"), _block_count(~is_guest).alias("own")
    )
    return join_lookup(
        pools, materialize(block_counts, folder), "host", spread_by="node"
    )


def _build_covering_tiles(pools: DataFrame) -> DataFrame:
    """Build tiles that pair each guest node with every other node in its pool.

    Pairs within the host component need no comparison. Guest blocks are numbered first, and each is
    paired with every later block. If a pool has only one block, such as when the overlap bound has
    pruned all host nodes, that block is paired with itself.
    """
    is_guest = F.col("component") != F.col("host")
    guest_blocks = F.col("guests")
    host_blocks = F.col("own")
    node_hash = F.xxhash64("node")
    block = F.when(is_guest, F.pmod(node_hash, guest_blocks)).otherwise(
        guest_blocks + F.pmod(node_hash, host_blocks)
    )
    partners = F.sequence(
        F.lit(0),
        F.when(is_guest, guest_blocks + host_blocks).otherwise(guest_blocks) - 1,
    )
    partners = F.when(guest_blocks + host_blocks == 1, partners).otherwise(
        F.array_remove(partners, block)
    )
    paired = pools.filter(guest_blocks > 0).withColumn("partner", F.explode(partners))
    tile = F.xxhash64("host", F.least(block, "partner"), F.greatest(block, "partner"))
    return paired.select(tile.alias("tile"), "node", "component")


def _confirmed(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return edges ``a, b`` between components in each tile, verified on the full shingle sets."""

    def to_record_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
        endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
        return pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks(batches, "shingles")
        rows = (row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
        edges = set()
        for _, members in groupby(rows, itemgetter(0)):
            _, labels, packed = zip(*members)
            if len(labels) > 1:
                unpacked = [np.frombuffer(buffer, np.uint64) for buffer in packed]
                roots = group_similar_sets(unpacked, percent)
                edges.update(
                    (labels[i], label)
                    for i, label in zip(roots, labels)
                    if labels[i] != label
                )
            if len(edges) >= _LINKS_PER_BATCH:
                yield to_record_batch(edges)
                edges = set()
        yield to_record_batch(edges)

    tile_sets = tiles.join(sets, "node").select("tile", "component", "shingles")
    sorted_tiles = tile_sets.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(find_edges, "a bigint, b bigint")
