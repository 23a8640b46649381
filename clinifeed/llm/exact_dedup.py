"""Exact deduplication of texts that are identical after removing all ASCII whitespace.

Rows are grouped by a 128-bit hash of the normalized content, after a byte-level check for hash
collisions. Each group keeps the row with the longest original text, with ties broken by smallest
``doc_id`` (nulls last). Fully identical rows are reduced to one. Null text is treated as empty.
Every shuffle uses map-side reduction or salting, so groups can be arbitrarily large.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinifeed.llm.columns import WHITESPACE_PATTERN, unique_column_name, text_or_empty
from clinifeed.operators.joins import skew_safe_join
from clinifeed.sources.workspace import materialize, new_folder

HASH_BITS = 128


def find_exact_duplicate_groups(
    docs: DataFrame, hash_bits: int = HASH_BITS
) -> DataFrame:
    """Assign each row to its exact-duplicate group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the hash of the
    normalized content. Extra input columns are ignored.
    """
    folder = new_folder(docs.sparkSession, "exact-copies")
    fingerprints = docs.select(
        "doc_id",
        (-F.length(text_or_empty())).alias("shortness"),
        _hash_content().alias("text_sha256"),
        _build_collision_safe_key(docs, hash_bits).alias("group_key"),
    )
    indexed = materialize(
        fingerprints.withColumn("row", F.monotonically_increasing_id()), folder
    )
    groups = indexed.groupBy("group_key").agg(
        F.count("*").alias("size"),
        F.expr(
            "min(struct(shortness, doc_id IS NULL AS nameless, doc_id, row)) AS best"
        ),
    )
    duplicate_groups = materialize(groups.filter("size > 1"), folder)
    return skew_safe_join(
        indexed, duplicate_groups, "group_key", "left", spread_by="row"
    ).select(
        "doc_id",
        F.when(F.isnull("size"), F.col("doc_id"))
        .otherwise(F.col("best.doc_id"))
        .alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("row") == F.col("best.row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, hash_bits: int = HASH_BITS) -> DataFrame:
    """Keep one row per exact-duplicate group, preserving all columns."""
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy(_build_collision_safe_key(docs, hash_bits))
    rank_window = window.orderBy(
        F.length(text_or_empty()).desc(), F.asc_nulls_last("doc_id"), "text"
    )
    ranked = docs.withColumn(rank_col, F.row_number().over(rank_window))
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def _normalize_content() -> Column:
    return F.regexp_replace(
        F.replace(text_or_empty(), F.lit(" ")), WHITESPACE_PATTERN, ""
    ).cast("binary")


def _hash_content() -> Column:
    return F.sha2(_normalize_content(), 256)


def _build_collision_safe_key(docs: DataFrame, hash_bits: int) -> Column:
    """Return the content hash as a grouping key, appending the content if any hashes collide."""
    digest = F.unhex(F.substring(_hash_content(), 1, hash_bits // 4))
    contents = docs.select(
        digest.alias("digest"), _normalize_content().alias("content")
    ).distinct()
    collisions = contents.groupBy("digest").count().filter("count > 1")
    return digest if collisions.isEmpty() else F.concat(digest, _normalize_content())
