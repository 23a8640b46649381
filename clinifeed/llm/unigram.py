"""A unigram model with add-one smoothing, used as the baseline for other language models.

The most frequent words are broadcast for a map-side lookup. Only rare words go through a join, so
the vocabulary can be any size and frequent words do not cause skew.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.llm.batches import (
    CHUNK_BYTES,
    sizes_to_offsets,
    iter_chunks,
    tokenize_lowercase,
)
from clinifeed.llm.columns import document_key, text_or_empty
from clinifeed.sources.workspace import materialize, new_folder

COMMON_WORDS = 500_000
MAX_COMMON_BYTES = 64

# Words are never empty, so the empty string is a safe end-of-text token.
_END_TOKEN = ""
# Larger chunks reduce vocabulary duplication across chunks.
_CHUNK_BYTES = 3 * CHUNK_BYTES


def compute_unigram_scores(
    docs: DataFrame, is_training: Column, max_common_words: int = COMMON_WORDS
) -> DataFrame:
    """Score every document using token counts from the rows where ``is_training`` is true.

    Tokens are the ASCII-lowercased words of a text plus an end token; null text has only the end
    token. Returns ``doc_id``, ``key``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (N) and ``base_score``, the sum of
    log10((count + 1) / (N + distinct tokens + 1)). Rows are not deduplicated, and null ids are
    treated like any other id. Other columns are ignored.
    """
    folder = new_folder(docs.sparkSession, "unigrams")
    text = text_or_empty().alias("text")
    flagged_df = docs.select(text, is_training.eqNullSafe(True).alias("learn"))
    counts = materialize(_count_words(flagged_df), folder)
    aggregates = (F.count("*"), F.sum("count"), F.count_if(F.col("count") > 0))
    levels = sorted(counts.groupBy("level").agg(*aggregates).collect(), reverse=True)
    n_training, n_distinct = (sum(level[index] for level in levels) for index in (2, 3))
    cumulative_words = accumulate(level[1] for level in levels)
    common_levels = [
        level[0]
        for level, n_words in zip(levels, cumulative_words)
        if n_words <= max_common_words
    ]
    is_common = F.col("level").isin(common_levels) & (
        F.octet_length("word") <= MAX_COMMON_BYTES
    )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), document_key().alias("key"), text
    )
    partial_scores = _aggregate_common_tokens(
        texts, counts.filter(is_common).select("word", "count").toArrow()
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id()), folder
    )
    rare_scores = (
        partial_scores.select("row", F.explode("rare").alias("word"))
        .join(counts.filter(~is_common & (F.col("count") > 0)), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log"),
        )
    )
    denominator = F.col("n_tokens") * math.log10(n_training + n_distinct + 1)
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "key",
        "n_tokens",
        (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(n_training).cast("bigint").alias("train_tokens"),
        (F.col("log") + F.zeroifnull("rare_log") - denominator).alias("base_score"),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each ``word`` with its training ``count`` and log-scale corpus frequency ``level``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
            vocabulary, codes, offsets = tokenize_lowercase(chunk["text"])
            is_training_doc = chunk["learn"].to_numpy(zero_copy_only=False)
            is_training_token = np.repeat(is_training_doc, np.diff(offsets))
            training_counts = np.bincount(
                codes[is_training_token], minlength=len(vocabulary)
            )
            columns = {
                "word": pa.concat_arrays(
                    [vocabulary.cast(pa.string()), pa.array([_END_TOKEN])]
                ),
                "count": np.append(training_counts, is_training_doc.sum()),
                "uses": np.append(np.bincount(codes), chunk.num_rows),
            }
            yield pa.record_batch(columns)

    partial_counts = texts.mapInArrow(
        count_partition, "word string, count bigint, uses bigint"
    )
    level = F.floor(4 * F.log2(F.sum("uses")))
    return partial_counts.groupBy("word").agg(
        F.sum("count").alias("count"), level.alias("level")
    )


def _aggregate_common_tokens(texts: DataFrame, common_counts: pa.Table) -> DataFrame:
    """Aggregate each document's common tokens and list its remaining tokens in ``rare``."""
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(
        common_counts.combine_chunks()
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words = broadcast_counts.value["word"]
        counts = np.append(broadcast_counts.value["count"].to_numpy(), 0)
        for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
            words = tokenize_lowercase(chunk["text"])
            vocabulary = pa.concat_arrays(
                [words.vocabulary.cast(pa.string()), pa.array([_END_TOKEN])]
            )
            codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
            offsets = words.bounds + np.arange(len(words.bounds))
            indices = pc.index_in(vocabulary, common_words).fill_null(-1).to_numpy()
            is_rare = (indices < 0)[codes]
            training_counts = counts[indices]
            rare_offsets = sizes_to_offsets(
                np.add.reduceat(is_rare, offsets[:-1])
            ).astype(np.int32)
            columns = {
                "doc_id": chunk["doc_id"],
                "key": chunk["key"],
                "n_tokens": np.diff(offsets),
                "known": np.add.reduceat((training_counts > 0)[codes], offsets[:-1]),
                "log": np.add.reduceat(
                    np.log10(training_counts + 1)[codes], offsets[:-1]
                ),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, vocabulary.take(codes[is_rare])
                ),
            }
            yield pa.record_batch(columns)

    totals_ddl = "n_tokens bigint, known bigint, log double"
    return texts.mapInArrow(
        score_partition, f"doc_id bigint, key string, {totals_ddl}, rare array<string>"
    )
