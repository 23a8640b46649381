"""Gapless row numbers for groups of any size.

``row_number`` sorts an entire group in one task. This module splits each group into ordered blocks
of bounded size, numbers each block independently, and offsets it by the row count of preceding
blocks. Blocks depend only on column values, so numbering is deterministic across task retries.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinifeed.functions.lookups import create_literal_df
from clinifeed.schema import to_ddl
from clinifeed.session import estimate_size_bytes
from clinifeed.sources.workspace import COSTLY_SCAN_BYTES, materialize, new_folder

BLOCK_BITS = 14
SPAN_BITS = 39
MAX_BROADCAST_BLOCKS = 10_000


def compute_id_blocks(
    unique_id: Column | str, block_bits: int = BLOCK_BITS
) -> list[Column]:
    """Bucket a unique 64-bit id into coarse and fine ranges.

    For any id distribution, a fine range holds at most 2**14 rows, a coarse range holds at most
    2**25 fine ranges, and there are at most 2**25 coarse ranges.
    """
    return [F.shiftright(unique_id, SPAN_BITS), F.shiftright(unique_id, block_bits)]


def add_row_number_by_id(
    df: DataFrame,
    output_column: str,
    unique_id: str,
    within: Sequence[str] = (),
    few_blocks: int = MAX_BROADCAST_BLOCKS,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by a unique id."""
    blocks = compute_id_blocks(unique_id)
    return add_row_number_by_blocks(
        df, output_column, blocks, [unique_id], within, few_blocks=few_blocks
    )


def add_row_number_by_blocks(
    df: DataFrame,
    output_column: str,
    blocks: Sequence[Column],
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    only_split: Column | None = None,
    few_blocks: int = MAX_BROADCAST_BLOCKS,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``blocks`` and then ``order``.

    ``blocks`` are integer expressions, coarsest first. Neither they nor the ``within`` columns may
    be null. If ``only_split`` is given, groups where it is false use a single block. With at most
    ``few_blocks`` blocks, offsets are computed on the driver and broadcast, saving several stages.
    """
    should_split = F.lit(True) if only_split is None else only_split
    levels = [f"_block_{depth}" for depth in range(len(blocks))]
    keys = [*within, *levels]
    blocked_df = df.withColumns(
        {
            level: F.coalesce(F.when(should_split, block), F.lit(0))
            for level, block in zip(levels, blocks)
        }
    )
    sizes = blocked_df.filter(should_split).groupBy(*keys).count()
    if estimate_size_bytes(sizes) > COSTLY_SCAN_BYTES:
        sizes = materialize(sizes, new_folder(df.sparkSession, "block-sizes"))
    offsets = _try_broadcast_offsets(
        sizes, within, few_blocks
    ) or _compute_block_offsets(sizes, within, levels)
    block_row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        blocked_df.withColumn("_place", block_row_number)
        .join(offsets, keys, "left")
        .select(
            *df.columns, F.expr("coalesce(_before, 0) + _place").alias(output_column)
        )
    )


def _try_broadcast_offsets(
    sizes: DataFrame, within: Sequence[str], limit: int
) -> DataFrame | None:
    if len(blocks := sizes.take(limit + 1)) > limit:
        return None
    offsets, running_totals = [], Counter()
    for block in sorted(blocks):
        group_key = block[: len(within)]
        offsets.append(block.asDict() | {"count": running_totals[group_key]})
        running_totals[group_key] += block["count"]
    offsets_df = create_literal_df(sizes.sparkSession, offsets, to_ddl(sizes.schema))
    return F.broadcast(offsets_df.withColumnRenamed("count", "_before"))


def _compute_block_offsets(
    sizes: DataFrame, within: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    """Compute each block's row offset within its group, using one running total per level."""
    *parent_levels, finest_level = levels
    parent_keys = [*within, *parent_levels]
    running_total = F.sum("count").over(
        Window.partitionBy(*parent_keys).orderBy(finest_level)
    )
    local_offsets = sizes.withColumn("_before", running_total - F.col("count")).drop(
        "count"
    )
    if not parent_levels:
        return local_offsets
    parent_sizes = sizes.groupBy(*parent_keys).agg(F.sum("count").alias("count"))
    parent_offsets = _compute_block_offsets(
        parent_sizes, within, parent_levels
    ).withColumnRenamed("_before", "_outside")
    joined_df = local_offsets.join(parent_offsets, parent_keys, "left")
    return joined_df.withColumn("_before", F.expr("_before + _outside")).drop(
        "_outside"
    )
