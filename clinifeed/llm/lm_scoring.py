"""Document scoring with a self-attention language model trained on the corpus itself.

Texts are lowercased and tokenized once into a materialized table. Each task then trains a model
replica on its partition, and Spark averages the replicas' parameters. Training runs for exactly one
epoch, and only the fixed-size model is ever collected or broadcast.
"""

from base64 import b64decode
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.llm.attention import (
    AttentionNetwork,
    ModelConfig,
    initialize_state,
    assign_token_classes,
    windows,
)
from clinifeed.llm.batches import to_binary_array, iter_chunks, flatten_bytes
from clinifeed.llm.columns import document_key, text_or_empty
from clinifeed.llm.subwords import ID_TYPE, PieceEncoder, id_bytes
from clinifeed.sources.workspace import materialize, new_folder

# Pre-tokenization pattern expected by byte-level rank files.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Replicas are averaged after these percentages of the documents. A short warm-up round gives them a
# common starting point; without it they would diverge too much for averaging to work.
AVERAGE_AFTER = (4, 100)

# Very long words overflow the tokenizer's stack, so they are encoded in chunks of this length.
_PIECE_CHUNK_SIZE = 1024


class LanguageModel(NamedTuple):
    """Network state plus each token's class and training count. The last token is EOS."""

    state: np.ndarray
    class_of: np.ndarray
    counts: np.ndarray


def compute_attention_scores(
    docs: DataFrame,
    is_training: Column,
    ranks_file: str,
    config: ModelConfig = ModelConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``n_subwords`` and ``score`` (log10 probability) for each row.

    The model is trained on the rows where ``is_training`` is true, tokenized with a tiktoken rank
    file. Its weights, and therefore the scores, vary slightly with partitioning. For null or empty
    text, only the EOS token is scored. Duplicate rows count once per occurrence, and null ids are
    treated like any other. With no training rows the model keeps its initial weights. Extra input
    columns are ignored.
    """
    entries = (line.split() for line in Path(ranks_file).read_bytes().splitlines())
    vocab = [
        b64decode(token)
        for token, _ in sorted(entries, key=lambda entry: int(entry[1]))
    ]
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        document_key().alias("key"),
        is_training.alias("training"),
        text_or_empty().alias("text"),
    )
    encoded = materialize(
        _encode_texts(texts, vocab), new_folder(docs.sparkSession, "subwords")
    )
    token_classes = assign_token_classes(vocab, config.classes)
    model = LanguageModel(
        initialize_state(len(token_classes), config),
        token_classes,
        np.zeros(len(token_classes)),
    )
    bucket = F.pmod(F.xxhash64("key"), F.lit(100))
    for start, end in pairwise((0, *AVERAGE_AFTER)):
        round_docs = encoded.filter(F.col("training") & bucket.between(start, end - 1))
        model = _train_and_average(model, round_docs, config)
    return _score_texts(encoded, model, config)


def _min_id_dtype(max_id: int) -> np.dtype:
    return np.min_scalar_type(max_id).newbyteorder("<")


def _encode_texts(texts: DataFrame, vocab: list[bytes]) -> DataFrame:
    vocab_bc = texts.sparkSession.sparkContext.broadcast(vocab)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {token: rank for rank, token in enumerate(vocab_bc.value)}
        tokenizer = tiktoken.Encoding(
            "subwords", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        encoder = PieceEncoder(
            lambda pieces: (_encode_piece(tokenizer, piece) for piece in pieces)
        )
        for chunk in iter_chunks(batches):
            data, offsets = flatten_bytes(encoder.encode(pc.ascii_lower(chunk["text"])))
            downcast_ids = data.view(ID_TYPE).astype(_min_id_dtype(len(ranks)))
            ids = to_binary_array(downcast_ids, offsets // ID_TYPE.itemsize)
            yield chunk.drop_columns("text").append_column("ids", ids)

    return texts.mapInArrow(
        encode_batches, "doc_id bigint, key string, training boolean, ids binary"
    )


def _encode_piece(tokenizer: tiktoken.Encoding, piece: str) -> bytes:
    if len(piece) <= _PIECE_CHUNK_SIZE:
        return id_bytes(tokenizer.encode_ordinary(piece))
    starts = range(0, len(piece), _PIECE_CHUNK_SIZE)
    return b"".join(
        _encode_piece(tokenizer, piece[start : start + _PIECE_CHUNK_SIZE])
        for start in starts
    )


def _unpack_token_ids(
    chunk: pa.RecordBatch, max_id: int
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(chunk["ids"])
    dtype = _min_id_dtype(max_id)
    return data.view(dtype), offsets // dtype.itemsize


def _train_and_average(
    model: LanguageModel, encoded: DataFrame, config: ModelConfig
) -> LanguageModel:
    """Train one replica per task and average them, weighting each state row by its token count."""
    model_bc = encoded.sparkSession.sparkContext.broadcast(tuple(model))

    def train_replica(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_state, token_classes, _ = model_bc.value
        state = initial_state.copy()
        eos_id = len(token_classes) - 1
        network = AttentionNetwork(state, token_classes, config)
        counts = np.zeros(state.shape[1], np.int64)
        for chunk in iter_chunks(batches, "ids"):
            ids, offsets = _unpack_token_ids(chunk, eos_id)
            for batch in windows(ids, offsets, eos_id, config, mixed=True):
                network.learn(batch)
            counts[:eos_id] += np.bincount(ids, minlength=eos_id)
            counts[eos_id] += chunk.num_rows
            counts[eos_id + 1 :] += len(ids) + chunk.num_rows
        rows = np.flatnonzero(counts)
        weighted_state = np.hstack(state[:, rows]) * counts[rows, None]
        values = pa.array(list(weighted_state), pa.list_(pa.float64()))
        yield pa.record_batch({"row": rows, "seen": counts[rows], "cells": values})

    replicas = encoded.select("ids").mapInArrow(
        train_replica, "row bigint, seen bigint, cells array<double>"
    )
    sum_exprs = (F.sum(F.col("cells")[i]) for i in range(2 * config.width))
    totals = replicas.groupBy("row").agg(F.sum("seen"), *sum_exprs).toArrow()
    rows, counts, *weighted_sums = (column.to_numpy() for column in totals.columns)
    state = model.state.copy()
    state[:, rows] = np.hsplit(np.column_stack(weighted_sums) / counts[:, None], 2)
    token_counts = np.bincount(rows, counts, state.shape[1])[: len(model.counts)]
    return LanguageModel(state, model.class_of, model.counts + token_counts)


def _score_texts(
    encoded: DataFrame, model: LanguageModel, config: ModelConfig
) -> DataFrame:
    model_bc = encoded.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, token_classes, token_counts = model_bc.value
        network = AttentionNetwork(state, token_classes, config)
        eos_id = len(token_classes) - 1
        smoothed = token_counts + 0.5
        in_class_log_probs = np.log(
            smoothed / np.bincount(token_classes, smoothed)[token_classes]
        )
        for chunk in iter_chunks(batches, "ids"):
            ids, offsets = _unpack_token_ids(chunk, eos_id)
            doc_log_probs = np.zeros(chunk.num_rows)
            for batch in windows(ids, offsets, eos_id, config):
                log_probs = network.class_log_probabilities(
                    batch
                ) + in_class_log_probs.take(batch.targets)
                np.add.at(
                    doc_log_probs, batch.owners, (log_probs * batch.counted).sum(axis=1)
                )
            results = {
                "n_subwords": np.diff(offsets) + 1,
                "score": doc_log_probs / np.log(10),
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "key": chunk["key"], **results}
            )

    return encoded.mapInArrow(
        score_batches, "doc_id bigint, key string, n_subwords bigint, score double"
    )
