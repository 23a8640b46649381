"""A Bloom filter of customer ids, stored as a table so it need not fit on a single machine."""

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.sources.warehouse import Warehouse

TABLE = "known_customer_filter"

# 48 ids per 512-bit block: under 11 bits per id, with a false positive rate of about 0.8%.
WORD_COLUMNS = [f"word_{index}" for index in range(8)]
IDS_PER_BLOCK = 48

_NUM_BLOCKS_PROPERTY = f"{TABLE}.blocks"


class CustomerBloomFilter:
    """Split-block Bloom filter. Each id hashes to one block (a row) and sets one bit per word."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def build(self, customers_df: DataFrame) -> None:
        """Build a filter from the given ``customer_id`` values, overwriting the stored one."""
        num_blocks = max(ceil(customers_df.count() / IDS_PER_BLOCK), 1)
        word_aggs = (
            F.bit_or(_compute_bit_mask(word)).alias(word) for word in WORD_COLUMNS
        )
        with self._warehouse.transaction():
            self._warehouse.replace(
                TABLE,
                customers_df.groupBy(_compute_block_index(num_blocks)).agg(*word_aggs),
            )
            self._warehouse.record(_NUM_BLOCKS_PROPERTY, num_blocks)

    def screen(self, df: DataFrame) -> DataFrame:
        """Add a ``maybe_known`` flag, which may have false positives but no false negatives."""
        probe_df = df.select(
            "*", _compute_block_index(self._warehouse.progress(_NUM_BLOCKS_PROPERTY))
        )
        all_bits_set = reduce(
            and_,
            (
                F.col(word).bitwiseAND(_compute_bit_mask(word)) != 0
                for word in WORD_COLUMNS
            ),
        )
        return probe_df.join(self._warehouse.read(TABLE), "block", "left").select(
            *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias("maybe_known")
        )


def _compute_block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(num_blocks)).alias("block")


def _compute_bit_mask(word: str) -> Column:
    bit_index = F.pmod(F.xxhash64(F.lit(word), "customer_id"), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
