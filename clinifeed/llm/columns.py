"""Column expressions shared by the text operators."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 128


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit(""))


def find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_chars(text: Column, pattern: Column) -> Column:
    """Count the characters that match an ASCII character class.

    Avoids ``regexp_count``, which would materialize every match.
    """
    return F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, pattern, F.lit(""))
    )


def document_key() -> Column:
    """Build a non-null key shared only by rows with the same ``doc_id`` and ``text``."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text")))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string, modulo ``num_folds``, equals ``fold``.

    A null id belongs to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate it at every reference inside a lambda.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(
    values: Column, term: Callable[[Column], Column], data_type: str = "bigint"
) -> Column:
    """Sum ``term`` over the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + term(x))


def map_pairs(
    values: Column, combine: Callable[[Column, Column], Column], offset: int = 1
) -> Column:
    """Combine each element with the one ``offset`` positions after it."""

    def combine_pairs(items: Column) -> Column:
        shifted = F.slice(
            items, 1 + offset, F.greatest(F.size(items) - offset, F.lit(0))
        )
        return F.transform(shifted, lambda x, i: combine(items[i], x))

    return let(values, combine_pairs)


def slice_range(values: Column, start: Column, end: Column) -> Column:
    """Return the elements at zero-based indices ``[start, end)``.

    Avoids ``slice``, which copies the entire array when used inside a lambda.
    """
    last = F.least(end, F.size(values)) - 1
    sliced = F.transform(F.sequence(start, last), lambda i: values[i])
    return F.when(start <= last, sliced).otherwise(F.array())


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Appending copies the array, so long arrays are scanned in blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        def step(acc: Column, x: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

        return F.aggregate(items, F.array(initial), step)

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        scanned = let(
            scan(block_totals, F.lit(0)),
            lambda prefixes: F.transform(
                blocks, lambda block, i: scan(block, prefixes[i])
            ),
        )
        return F.flatten(
            F.transform(scanned, lambda block: F.slice(block, 2, _SCAN_BLOCK_SIZE))
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(items), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: slice_range(items, start, start + _SCAN_BLOCK_SIZE)
        )

    return let(let(values, split_into_blocks), scan_blocks)
