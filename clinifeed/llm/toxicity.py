"""Toxicity classifier trained only on confirmed toxic documents and unlabelled text.

Features are words and word prefixes, which capture inflected forms. Feature selection keeps those
that are far more frequent in the confirmed documents than in the corpus. The corpus is then
partitioned into shards, a linear classifier is fitted on each by minimising the non-negative
positive-unlabelled (nnPU) risk of Kiryo et al. (NeurIPS 2017), and the classifiers are averaged.
"""

import math
from collections.abc import Iterable, Iterator
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinifeed.llm.batches import (
    sizes_to_offsets,
    iter_chunks,
    tokenize_lowercase,
    hash_strings,
)
from clinifeed.llm.columns import text_or_empty
from clinifeed.llm.lookups import filter_by_keys
from clinifeed.sources.workspace import materialize, scratch_folder

MAX_POSITIVES = 20_000
SHARD_DOCUMENTS = 20_000
# Prior estimate of how many candidate features are truly informative.
EXPECTED_FEATURES = 8
STEM_CHARS = (3, 4, 5, 6, 7)

STEPS = 300
LEARNING_RATE = 0.1
SPARSITY = 0.002
DROPOUT = 0.35

_TRIM_CHARS = punctuation + "«»“”‘’„¿¡…"


class ToxicityClassifier(NamedTuple):
    """Linear model with a bias and one weight per hashed binary feature."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_positives: int = MAX_POSITIVES,
) -> ToxicityClassifier:
    """Fit a classifier, treating all ``docs`` as unlabelled data with a toxic fraction of ``prior``.

    ``toxic_ids`` holds the ``doc_id`` of confirmed positives, of which the ``max_positives`` with
    the lowest hash are used. If there are no positives, or they share no informative features,
    the classifier predicts the prior for every text.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sampled_ids = (
        toxic_ids.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_positives)
    )
    with scratch_folder(docs.sparkSession) as folder:
        toxic_docs = filter_by_keys(
            texts, F.col("doc_id"), materialize(sampled_ids, folder)
        )
        deduped_by_id = toxic_docs.groupBy("doc_id").agg(F.min("text").alias("text"))
        deduped_by_text = deduped_by_id.groupBy("text").agg(
            F.min("doc_id").alias("doc_id")
        )
        positives = materialize(deduped_by_text, folder)
        features, noise_probs = _select_features(positives, texts, prior, folder)
        if not len(features):
            return ToxicityClassifier(
                features, np.zeros(0), math.log(prior / (1 - prior))
            )
        positive_vectors = (
            _vectorize_texts(positives, features)
            .toArrow()
            .sort_by("draw")["present"]
            .combine_chunks()
        )
    broadcast_positives = docs.sparkSession.sparkContext.broadcast(positive_vectors)

    def fit_shard(shard: pa.Table) -> pa.Table:
        counts = shard["count"].to_numpy()
        unlabelled = shard["present"].combine_chunks()
        params = fit_weights(
            broadcast_positives.value,
            unlabelled,
            counts,
            prior,
            SPARSITY * noise_probs + 1e-6,
        )
        sizes = np.full(len(params), counts.sum())
        return pa.table(
            {"place": np.arange(len(params)), "weight": params, "size": sizes}
        )

    num_shards = math.ceil(texts.count() / SHARD_DOCUMENTS)
    shard_id = F.pmod("draw", F.lit(num_shards)).alias("shard")
    vector_counts = (
        _vectorize_texts(texts, features).groupBy(shard_id, "present").count()
    )
    # Shards are small but CPU-heavy, so repartition to stop Spark coalescing them into one task.
    sharded = vector_counts.repartition(num_shards, "shard").groupBy("shard")
    shard_params = sharded.applyInArrow(
        fit_shard, "place bigint, weight double, size bigint"
    )
    mean_params = (
        shard_params.groupBy("place")
        .agg(F.expr("sum(weight * size) / sum(size)"))
        .collect()
    )
    *weights, bias = (mean for _, mean in sorted(mean_params))
    return ToxicityClassifier(features, np.array(weights), bias)


def score_toxicity(docs: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, based only on its text.

    Null and empty texts get the bias-only score, which is the minimum. Other columns are ignored.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            row_indices, feature_indices = _find_feature_occurrences(
                chunk["text"], classifier.features
            )
            weight_sums = np.bincount(
                row_indices, classifier.weights[feature_indices], chunk.num_rows
            )
            scores = _sigmoid(weight_sums + classifier.bias)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(score_batches, "doc_id bigint, score double")


def fit_weights(
    positives: pa.ListArray,
    unlabelled: pa.ListArray,
    counts: np.ndarray,
    prior: float,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the sigmoid loss with Adam and return the feature weights followed by the bias.

    The negative-class risk is the risk on the unlabelled rows, weighted by ``counts``, minus
    ``prior`` times the risk on the positives. A value below zero indicates overfitting and is
    clamped to zero. Weights are constrained to be non-negative, so adding benign text cannot mask
    toxic content. Feature dropout at each step keeps features from co-adapting.
    """
    rows = pa.concat_arrays([positives, unlabelled.cast(positives.type)])
    row_indices = pc.list_parent_indices(rows).to_numpy()
    feature_indices = rows.flatten().to_numpy()
    pos_row_weights = np.repeat(
        [prior / len(positives), 0], [len(positives), len(unlabelled)]
    )
    neg_row_weights = (
        np.append(np.zeros(len(positives)), counts / counts.sum()) - pos_row_weights
    )
    params = np.append(np.zeros(len(penalties)), math.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, len(params)))
    rng = np.random.default_rng(0)
    for step in range(1, STEPS + 1):
        keep_mask = rng.random(len(penalties)) >= DROPOUT
        weight_sums = np.bincount(
            row_indices, (params[:-1] * keep_mask)[feature_indices], len(rows)
        )
        scores = _sigmoid(weight_sums + params[-1])
        score_grads = neg_row_weights * (neg_row_weights @ scores > 0) - pos_row_weights
        logit_grads = score_grads * scores * (1 - scores)
        gradient = (
            np.bincount(feature_indices, logit_grads[row_indices], len(penalties))
            * keep_mask
            + penalties
        )
        gradient = np.append(gradient, logit_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        gradient_rms = np.sqrt(second_moment / (1 - 0.99**step) + 1e-18)
        params -= LEARNING_RATE * first_moment / (1 - 0.9**step) / gradient_rms
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _hash_features(vocabulary: pa.Array) -> np.ndarray:
    """Return feature hashes with one row per feature type and one column per word.

    Words shorter than a stem length are used whole as that stem.
    """
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), _TRIM_CHARS)
    stems = [
        pc.utf8_slice_codeunits(normalized, 0, length).dictionary_encode()
        for length in STEM_CHARS
    ]
    stem_hashes = [
        hash_strings(stem.dictionary)[stem.indices.to_numpy()] for stem in stems
    ]
    return np.stack([*stem_hashes, hash_strings(normalized) + 1])


def _lookup_feature_indices(hashes: np.ndarray, features: np.ndarray) -> np.ndarray:
    indices = pc.index_in(hashes.ravel(), pa.array(features, pa.uint64()))
    return indices.fill_null(-1).to_numpy().reshape(hashes.shape)


def _find_feature_occurrences(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, feature index) pairs as two parallel arrays."""
    words = tokenize_lowercase(texts)
    vocab_features = _lookup_feature_indices(_hash_features(words.vocabulary), features)
    match_positions = np.flatnonzero((vocab_features >= 0).any(axis=0)[words.codes])
    row_indices = np.searchsorted(words.bounds, match_positions, "right") - 1
    feature_indices = vocab_features[:, words.codes[match_positions]]
    stride = len(features) + 1
    return np.divmod(
        np.unique((row_indices * stride + feature_indices)[feature_indices >= 0]),
        stride,
    )


def _vectorize_texts(texts: DataFrame, features: np.ndarray) -> DataFrame:
    """Return each text's feature indices (``present``) and a hash for sharding and sorting (``draw``)."""

    def vectorize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            row_indices, feature_indices = _find_feature_occurrences(
                chunk["text"], features
            )
            offsets = sizes_to_offsets(
                np.bincount(row_indices, minlength=chunk.num_rows)
            )
            vectors = pa.ListArray.from_arrays(
                offsets.astype(np.int32), feature_indices.astype(np.int32)
            )
            yield pa.record_batch({"draw": chunk["draw"], "present": vectors})

    keyed_texts = texts.select(F.xxhash64("doc_id", "text").alias("draw"), "text")
    return keyed_texts.mapInArrow(vectorize_batches, "draw bigint, present array<int>")


def _count_features(texts: DataFrame) -> DataFrame:
    """Count occurrences of each ``feature``, counting each distinct word once per text."""

    def count_in_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = tokenize_lowercase(chunk["text"])
            doc_word_pairs = np.sort(words.owners() << 32 | words.codes)
            doc_freqs = np.bincount(
                doc_word_pairs[np.diff(doc_word_pairs, prepend=-1) > 0] & 0xFFFFFFFF
            )
            hashes = _hash_features(words.vocabulary)
            unique_hashes, codes = np.unique(hashes.ravel(), return_inverse=True)
            counts = np.bincount(
                codes, np.broadcast_to(doc_freqs, hashes.shape).ravel()
            )
            yield pa.record_batch(
                {
                    "feature": unique_hashes.view(np.int64),
                    "uses": counts.astype(np.int64),
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_in_batches, "feature bigint, uses bigint"
    )
    return partial_counts.groupBy("feature").agg(F.sum("uses").alias("uses"))


def _select_features(
    positives: DataFrame, texts: DataFrame, prior: float, folder: str
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features overrepresented enough in the positives to get a non-zero weight.

    Returns the feature hashes and, for each, the probability that its overrepresentation is noise.
    A feature found only in toxic texts has a lift of ``1 / prior`` in the positives over the
    corpus, and a neutral feature has a lift of 1. The threshold is the geometric mean of the two.
    """
    observed = F.col("observed")
    overall = F.col("overall")
    candidates = (
        _count_features(positives).filter("uses > 1").toDF("feature", "observed")
    )
    corpus_counts = _count_features(texts).toDF("feature", "overall")
    counts = materialize(candidates.join(corpus_counts, "feature"), folder)
    num_candidates, base_rate = counts.agg(
        F.count("*"), F.sum(observed) / F.sum(overall)
    ).first()
    if not num_candidates:
        return np.zeros(0, np.uint64), np.zeros(0)
    expected = overall * base_rate
    epsilon = F.lit(1e-9)
    background = F.greatest(overall - observed, epsilon)
    log_likelihood_ratio = observed * F.log(observed / expected)
    log_likelihood_ratio += background * F.log(
        background / F.greatest(overall - expected, epsilon)
    )
    noise_prob = 1 / (
        1 + F.exp(log_likelihood_ratio - math.log(num_candidates / EXPECTED_FEATURES))
    )
    # Each positive contributes at most 2 * (prior / number of positives) * 1/4 to the gradient, where
    # 1/4 is the sigmoid's maximum slope. A weight whose penalty exceeds the total stays at zero.
    exceeds_penalty = observed * (prior / positives.count() / 2) > SPARSITY * noise_prob
    informative = counts.filter(
        (observed * math.sqrt(prior) > expected) & exceeds_penalty
    )
    selected = informative.select(
        "feature", log_likelihood_ratio.alias("evidence"), noise_prob.alias("doubt")
    ).toArrow()
    selected = selected.sort_by([("evidence", "descending"), ("feature", "ascending")])
    return selected["feature"].to_numpy().view(np.uint64), selected["doubt"].to_numpy()
