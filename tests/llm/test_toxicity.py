"""Tests for the toxicity classifier. The injected insults are made-up words."""

import zlib
from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa

from clinifeed.llm import queries, toxicity
from tests.llm.corpus import make_docs_df, generate_text, read_rows, write_corpus
from tests.support import to_multiset, parametrize_data_dirs


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_precision_and_recall_meet_threshold(spark, large_data):
    labels = dict(read_rows(large_data, "labels", "toxic"))
    rows = (
        queries.score_document_toxicity(spark, large_data).filter("held_out").collect()
    )
    labelled_predictions = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    y_true, y_pred = np.array(labelled_predictions).T
    assert y_true @ y_pred >= 0.85 * max(y_true.sum(), y_pred.sum())


@parametrize_data_dirs("awkward", "empty")
def test_every_row_gets_a_score(spark, data_dir):
    rows = queries.score_document_toxicity(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, is_held_out(doc_id)) for doc_id, _ in read_rows(data_dir)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_data, tmp_path):
    labels = read_rows(small_data, "labels", "toxic")
    flipped_labels = [
        (doc_id, 1, toxic ^ is_held_out(doc_id)) for doc_id, toxic in labels
    ]
    flipped_data_dir = write_corpus(tmp_path, read_rows(small_data), flipped_labels)
    expected = to_multiset(queries.score_document_toxicity(spark, small_data).collect())
    assert (
        to_multiset(queries.score_document_toxicity(spark, flipped_data_dir).collect())
        == expected
    )


def test_sharded_training_detects_unlabelled_toxic_documents(spark, monkeypatch):
    rng = Random(1)

    def make_text(doc_id):
        insult = rng.choice(["Zorbl", "quxx", "vrask"]) + generate_text(doc_id, 1) + "!"
        return f"{generate_text(doc_id, 30)} {insult if doc_id % 10 == 0 else ''}"

    monkeypatch.setattr(toxicity, "SHARD_DOCUMENTS", 700)
    docs_df = make_docs_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(2_000)]
    )
    classifier = toxicity.fit_toxicity(
        docs_df, docs_df.filter("doc_id % 30 = 0"), 0.1, max_positives=50
    )
    flagged = (
        toxicity.score_toxicity(docs_df, classifier).filter("score >= 0.7").collect()
    )
    assert {row.doc_id for row in flagged} == set(range(0, 2_000, 10))


def generate_rare_words(count):
    rng = Random(count)
    return ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(count)]


def count_flagged_with_injected_insults(spark, texts, insults):
    rows = [
        (
            doc_id,
            text if doc_id % 5 else f"{text} {insults[doc_id // 5 % len(insults)]}",
        )
        for doc_id, text in enumerate(texts)
    ]
    docs_df = make_docs_df(spark, rows)
    classifier = toxicity.fit_toxicity(docs_df, docs_df.filter("doc_id % 5 = 0"), 0.2)
    flagged = (
        toxicity.score_toxicity(docs_df, classifier).filter("score >= 0.7").collect()
    )
    return Counter("harmless" if row.doc_id % 5 else "toxic" for row in flagged)


def test_learns_all_long_tail_insults(spark):
    texts = [generate_text(doc_id, 10) for doc_id in range(20_000)]
    assert count_flagged_with_injected_insults(
        spark, texts, generate_rare_words(400)
    ) == {"toxic": 4_000}


def test_learns_rare_insults_among_many_frequent_benign_words(spark):
    benign_text = " ".join(generate_rare_words(30_000))
    texts = [benign_text + " " * doc_id for doc_id in range(20)]
    assert count_flagged_with_injected_insults(
        spark, texts, generate_rare_words(2)
    ) == {"toxic": 4}


def test_class_prior_determines_whether_positive_class_feature_predicts_toxicity():
    def score_with_prior(prior):
        positives = pa.array([[0]] * 9)
        unlabelled = pa.array([[0], []])
        counts = np.array([30, 70])
        weights = toxicity.fit_weights(
            positives, unlabelled, counts, prior, np.zeros(1)
        )
        return 1 / (1 + np.exp(-weights.sum()))

    assert score_with_prior(0.3) > 0.9 and score_with_prior(0.05) < 0.1
