"""Document quality filtering with heuristic rules and a likelihood ratio against a trusted subset.

Unigrams (words and punctuation runs) and bigrams are hashed into buckets (Xie et al., NeurIPS
2023). One scan computes bucket counts for the trusted documents and for all documents, and a second
scores each document by its mean log ratio. Only counts and hashes are shuffled, unless there are
too many trusted ids or duplicated texts to broadcast.
"""

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.llm.columns import (
    WORD_PATTERN,
    count_chars,
    let,
    map_pairs,
    total,
    text_or_empty,
)
from clinifeed.llm.lookups import flag_listed_documents, join_lookup
from clinifeed.sources.workspace import materialize, scratch_folder

BUCKETS = 2**14
PUNCTUATION_PATTERN = r"\p{Punct}+"
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 8

# Log ratios are fixed-point integers (thousandths), so scores do not depend on summation order.
_SCALE = 1000


class QualityThresholds(NamedTuple):
    """Thresholds a document must meet to be kept. ``min_score`` is in nats per n-gram."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = -0.35


def fit_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS
) -> list[int]:
    """Return the log ratio of each bucket's relative frequency in trusted texts versus all texts.

    The trusted multinomial uses the raw one as its prior. With no trusted texts, all ratios are 0.
    Duplicates of a text share a total weight of 1, so good texts are not penalized for duplication.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    duplicate_counts = (
        docs.groupBy(text_hash).agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    flagged = flag_listed_documents(docs, trusted_ids, "trusted").select("*", text_hash)
    weight = F.coalesce(1 / F.col("copies"), F.lit(1.0)).alias("vote")
    with scratch_folder(docs.sparkSession) as folder:
        duplicate_counts = materialize(duplicate_counts, folder)
        with_counts = join_lookup(
            flagged, duplicate_counts, "text_hash", "left", spread_by="doc_id"
        )
        # Exploding a plain column lets codegen fuse it with the aggregation. A non-outer explode
        # would add a filter that builds each array a second time.
        hashed = with_counts.select(
            weight, "trusted", _hash_ngrams(text_or_empty()).alias("hashes")
        )
        ngrams = hashed.withColumn("hash", F.explode_outer("hashes"))
        weight_sums = (F.sum("vote"), F.expr("sum(if(trusted, vote, 0))"))
        bucket_totals = ngrams.groupBy(
            F.pmod("hash", F.lit(buckets)).alias("bucket")
        ).agg(*weight_sums)
        counts = [row for row in bucket_totals.collect() if row.bucket is not None]
    raw_total, trusted_total = (sum(row[index] for row in counts) for index in (1, 2))
    ratios = [0] * buckets
    for bucket, raw_count, trusted_count in counts:
        raw_prob = raw_count / raw_total
        trusted_prob = (trusted_count + buckets * raw_prob) / (trusted_total + buckets)
        ratios[bucket] = round(_SCALE * math.log(trusted_prob / raw_prob))
    return ratios


def assess_quality(
    docs: DataFrame,
    log_ratios: list[int],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and flags for every row, including duplicates and rows with null ids.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line), ``n_repeat_words`` (words in repeated 8-word windows),
    ``base_failed`` (too short or too repetitive), ``kept`` and ``score``. A null or empty text gets
    0 for all counts and the score, and fails as too short. Other columns are ignored.
    """
    text, words = F.col("text"), F.col("words")
    n_spaces = (F.size("fields") - 1).alias("n_spaces")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    with_fields = texts.withColumn("fields", _fields(text))
    tokenized = with_fields.select(
        "doc_id", text, F.array_remove("fields", "").alias("words"), n_spaces
    )
    metrics = tokenized.withColumn("windows", _hash_windows(words)).select(
        "doc_id",
        F.size(words).cast("bigint").alias("n_words"),
        (F.length(text) - F.col("n_spaces")).cast("bigint").alias("word_chars"),
        count_chars(text, F.lit(SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        _count_duplicate_lines(text).cast("bigint").alias("n_dup_lines"),
        _count_repeated_words(words, F.col("windows")).alias("n_repeat_words"),
        _score(text, log_ratios).alias("score"),
    )
    fails_rules = _violates_thresholds(
        F.col("n_words"), F.col("n_repeat_words"), thresholds
    )
    is_kept = ~fails_rules & (F.col("score") >= thresholds.min_score)
    count_columns = metrics.drop("score").columns
    return metrics.select(
        *count_columns, fails_rules.alias("base_failed"), is_kept.alias("kept"), "score"
    )


def filter_by_quality(
    docs: DataFrame,
    log_ratios: list[int],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, with all columns and without deduplicating."""

    def violates_rules(words: Column) -> Column:
        n_repeated = let(
            _hash_windows(words), lambda windows: _count_repeated_words(words, windows)
        )
        return _violates_thresholds(
            F.size(words).cast("bigint"), n_repeated, thresholds
        )

    fails_rules = let(_split_words(text_or_empty()), violates_rules)
    return docs.filter(
        ~fails_rules & (_score(text_or_empty(), log_ratios) >= thresholds.min_score)
    )


def _violates_thresholds(
    n_words: Column, n_repeated: Column, thresholds: QualityThresholds
) -> Column:
    too_repetitive = 100 * n_repeated > thresholds.max_repeat_percent * n_words
    return (n_words < thresholds.min_words) | too_repetitive


def _fields(text: Column) -> Column:
    """Normalize whitespace and split on a literal space, avoiding a Java regex search per word."""
    return F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " ")


def _split_words(text: Column) -> Column:
    return F.array_remove(_fields(text), "")


def _hash_ngrams(text: Column) -> Column:
    def append_bigrams(hashes: Column) -> Column:
        return F.concat(
            hashes, map_pairs(hashes, lambda a, b: _combine_hashes(a, b, 21))
        )

    tokens = _split_words(F.regexp_replace(text, PUNCTUATION_PATTERN, " $0 "))
    return let(F.transform(tokens, lambda token: F.xxhash64(token)), append_bigrams)


def _combine_hashes(first: Column, second: Column, shift: int) -> Column:
    """Combine two hashes into an order-sensitive hash, at a fraction of the cost of rehashing."""
    return F.shiftright(first, shift).bitwiseXOR(second)


def _score(text: Column, log_ratios: list[int]) -> Column:
    ratio_lookup = F.split(F.lit(",".join(map(str, log_ratios))), ",").cast(
        "array<bigint>"
    )

    def average_log_ratios(ngrams: Column) -> Column:
        ratio_sum = total(
            ngrams, lambda ngram: ratio_lookup[F.pmod(ngram, F.lit(len(log_ratios)))]
        )
        return ratio_sum / _SCALE / F.greatest(F.size(ngrams), F.lit(1))

    return let(_hash_ngrams(text), average_log_ratios)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _hash_windows(words: Column) -> Column:
    def double_window_width(hashes: Column, width: int) -> Column:
        return map_pairs(hashes, lambda a, b: _combine_hashes(a, b, width), width)

    return reduce(
        double_window_width,
        (1, 2, 4),
        F.transform(words, lambda word: F.xxhash64(word)),
    )


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count words in repeated windows, comparing text only for windows with matching ``hashes``."""

    def get_window(start: Column) -> Column:
        window_text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return F.struct(window_text.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        steps = map_pairs(starts, lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS)))
        return total(steps, lambda step: step) + F.when(
            F.size(starts) > 0, WINDOW_WORDS
        )

    # Integers sort much faster than structs, so pack the hash (high bits) and position (low bits).
    packed = F.transform(
        hashes, lambda window_hash, start: F.shiftleft(window_hash, 32) + start
    )
    candidates = _find_duplicates_by_key(packed, lambda entry: F.shiftright(entry, 32))
    windows = F.transform(
        candidates, lambda entry: get_window(entry.bitwiseAND(2**32 - 1))
    )
    starts = F.sort_array(
        _find_duplicates_by_key(windows, lambda window: window["words"])["start"]
    )
    has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.coalesce(
        F.when(has_duplicates, let(starts, count_covered_words)), F.lit(0)
    )


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all elements with a duplicate key. Elements must sort primarily by that key."""

    def select_duplicates(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, i - 1)), key(F.get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, has_duplicate_key)

    return let(F.sort_array(values), select_duplicates)
