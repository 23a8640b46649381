import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinifeed.llm.attention import (
    AttentionNetwork,
    ModelConfig,
    initialize_state,
    windows,
)
from clinifeed.llm.batches import sizes_to_offsets
from clinifeed.llm.lm_scoring import compute_attention_scores
from clinifeed.llm.queries import SCORING_TOKENIZER, score_with_language_models
from clinifeed.llm.subwords import tokenizer_path
from clinifeed.llm.unigram import compute_unigram_scores
from tests.llm.corpus import (
    make_docs_df,
    tokenize_lowercase,
    make_edge_case_rows,
    read_rows,
)
from tests.support import parametrize_data_dirs

TINY = ModelConfig(width=8, classes=6, window=6, stride=4)
BOUNDARY = 5


def compute_expected_baseline(rows, is_training_doc):
    tokenized_docs = [
        (doc_id, [*tokenize_lowercase(text), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training_doc(doc_id)
        for token in tokens
    )
    denominator = counts.total() + len(counts) + 1
    for doc_id, tokens in tokenized_docs:
        score = math.fsum(
            math.log10((counts[token] + 1) / denominator) for token in tokens
        )
        yield doc_id, len(tokens), sum(
            counts[token] > 0 for token in tokens
        ), counts.total(), score


def assert_same_baseline(result, expected):
    columns = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    actual_rows = sorted(map(tuple, result.select(*columns).collect()), key=str)
    expected_rows = sorted(expected, key=str)
    assert actual_rows == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-9)) for row in expected_rows
    ]


def make_tiny_network(dtype=np.float32):
    state = initialize_state(BOUNDARY + 1, TINY).astype(dtype)
    return state[0], AttentionNetwork(state, np.arange(BOUNDARY + 1), TINY)


def make_batches(*sequences):
    ids = np.array([token for sequence in sequences for token in sequence], int)
    return list(
        windows(ids, sizes_to_offsets(list(map(len, sequences))), BOUNDARY, TINY)
    )


def compute_log_probabilities(network, *sequences):
    log_probs = (
        network.class_log_probabilities(batch)[batch.counted]
        for batch in make_batches(*sequences)
    )
    return np.concatenate(list(log_probs))


@parametrize_data_dirs("typical", "awkward", "empty")
def test_every_document_has_exact_baseline_and_finite_model_score(spark, data_dir):
    def is_training_doc(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 != 2

    result = score_with_language_models(spark, data_dir)
    assert_same_baseline(
        result, compute_expected_baseline(read_rows(data_dir), is_training_doc)
    )
    for row in result.collect():
        assert -math.inf < row.score < 0 and row.held_out != is_training_doc(row.doc_id)


@pytest.mark.parametrize("common_words", [0, 50])
def test_rare_word_join_preserves_unigram_scores(spark, common_words):
    result = compute_unigram_scores(
        make_docs_df(spark, make_edge_case_rows()), F.col("doc_id") != 9, common_words
    )
    assert_same_baseline(
        result,
        compute_expected_baseline(make_edge_case_rows(), lambda n: n not in (9, None)),
    )


def test_averaged_model_learns_without_held_out_leakage(spark, typical_data):
    def score_held_out(rows, train_filter):
        docs = (
            make_docs_df(spark, rows)
            .repartition(3, "doc_id")
            .sortWithinPartitions("doc_id")
        )
        scored_df = compute_attention_scores(
            docs, train_filter, tokenizer_path(SCORING_TOKENIZER)
        )
        return {row.doc_id: row for row in scored_df.filter("doc_id >= 900").collect()}

    rows = read_rows(typical_data)
    train_filter = F.col("doc_id") < 900
    trained = score_held_out(rows, train_filter)
    untrained = score_held_out(rows, F.lit(False))
    trained_total, untrained_total = (
        sum(row.score for row in scores.values()) for scores in (trained, untrained)
    )
    assert trained_total > untrained_total / 1.5
    altered_rows = [
        (doc_id, text[::-1] if doc_id >= 950 else text) for doc_id, text in rows
    ]
    altered_scores = score_held_out(altered_rows, train_filter)
    for doc_id in range(900, 950):
        assert altered_scores[doc_id].score == pytest.approx(
            trained[doc_id].score, rel=1e-4
        )
    assert (
        sum(altered_scores[n].score < trained[n].score for n in range(950, 1000)) >= 48
    )


def test_scores_very_long_word_without_truncation(spark):
    docs = make_docs_df(spark, [(1, "a" * 2_000_000)])
    row = compute_attention_scores(
        docs, F.lit(True), tokenizer_path(SCORING_TOKENIZER)
    ).first()
    assert row.n_subwords == 500_001 and -math.inf < row.score < 0


def test_windows_count_each_token_and_end_boundary_once():
    sequences = [
        [token % 5 for token in range(size)] for size in (0, 1, 3, 4, 5, 8, 2_000)
    ]
    scored_tokens = [[] for _ in sequences]
    for batch in make_batches(*sequences):
        for doc_index, targets, mask in zip(batch.owners, batch.targets, batch.counted):
            scored_tokens[doc_index] += targets[mask].tolist()
    assert scored_tokens == [[*sequence, BOUNDARY] for sequence in sequences]


def test_predictions_are_normalized_causal_and_independent_across_documents():
    _, network = make_tiny_network()
    prefix = [0, 3, 1, 4, 2]
    prefix_log_probs = compute_log_probabilities(network, prefix)
    continuations = [
        compute_log_probabilities(network, [2, 2], [*prefix, token, 1])[3:]
        for token in range(5)
    ]
    assert all(
        log_probs[:5] == pytest.approx(prefix_log_probs[:5])
        for log_probs in continuations
    )
    assert sum(
        np.exp(log_probs[5]) for log_probs in [*continuations, prefix_log_probs]
    ) == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences():
    weights, network = make_tiny_network(np.float64)
    weights *= 5
    sequences = ([0, 3, 1, 4, 2, 2, 0], [1])
    rows, gradient = network.gradient(*make_batches(*sequences))
    base_log_likelihood = compute_log_probabilities(network, *sequences).sum()
    for (index, column), derivative in np.ndenumerate(gradient):
        weights[rows[index], column] += 1e-7
        loss_delta = (
            base_log_likelihood - compute_log_probabilities(network, *sequences).sum()
        )
        weights[rows[index], column] -= 1e-7
        assert loss_delta / 1e-7 == pytest.approx(derivative, abs=1e-4)


def test_attention_learns_context_beyond_previous_token():
    _, network = make_tiny_network()
    alternating = [[a, b] * 20 for a in range(5) for b in range(5)]
    for batch in make_batches(*alternating) * 200:
        network.learn(batch)
    assert np.exp(compute_log_probabilities(network, [1, 4] * 20)[2:-1]).min() > 0.8
