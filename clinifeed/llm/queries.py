"""Queries that run the text operators over the full tables in a corpus directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinifeed.llm import bpe
from clinifeed.llm.columns import in_fold
from clinifeed.llm.exact_dedup import find_exact_duplicate_groups
from clinifeed.llm.lm_scoring import compute_attention_scores
from clinifeed.llm.near_dedup import find_near_duplicate_groups
from clinifeed.llm.packing import pack_documents
from clinifeed.llm.pii import BASE_RECOGNIZERS, find_pii
from clinifeed.llm.quality import assess_quality, fit_log_ratios
from clinifeed.llm.quotations import format_conversations, link_quotations
from clinifeed.llm.secret_scan import FORMAT_KINDS, find_secrets
from clinifeed.llm.spans import format_spans
from clinifeed.llm.subwords import tokenizer_path
from clinifeed.llm.tables import conversations, documents, labels, read_trusted_ids
from clinifeed.llm.toxicity import fit_toxicity, score_toxicity
from clinifeed.llm.unigram import compute_unigram_scores

PACKING_TOKENIZER = "byte_bpe_50k.json"
ROUND_TRIP_TOKENIZER = "word_bpe_49k.json"
SCORING_TOKENIZER = "byte_bpe_50k.tiktoken"


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative of its exact-duplicate group."""
    return find_exact_duplicate_groups(documents(spark, data_dir))


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation in reply order, with quoted text removed."""
    return format_conversations(link_quotations(conversations(spark, data_dir)))


def score_with_language_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with unigram and attention models, holding out one seventh from both."""
    docs = documents(spark, data_dir)
    held_out = in_fold(7, 2)
    unigram_scores = compute_unigram_scores(docs, ~held_out)
    attention_scores = compute_attention_scores(
        docs, ~held_out, tokenizer_path(SCORING_TOKENIZER)
    )
    deduplicated_scores = attention_scores.select(
        "key", "score", "n_subwords"
    ).dropDuplicates(["key"])
    joined = unigram_scores.join(deduplicated_scores, "key")
    return joined.select(
        "doc_id", held_out.alias("held_out"), *joined.drop("doc_id", "key").columns
    )


def list_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences, and list each piece with a checksum of its token ids."""
    pieces = pack_documents(
        documents(spark, data_dir), tokenizer_path(PACKING_TOKENIZER)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    source_columns = ("doc_id", "start", "length", checksum, "doc_tokens")
    return pieces.select(*source_columns, "sequence_id", "offset")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, and count those with a known format."""
    return _build_span_report(find_secrets(documents(spark, data_dir)), FORMAT_KINDS)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document's quality using heuristic rules and similarity to trusted documents."""
    docs = documents(spark, data_dir)
    return assess_quality(docs, fit_log_ratios(docs, read_trusted_ids(spark, data_dir)))


def near_dedup(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Map each document to the representative of its near-duplicate group."""
    return find_near_duplicate_groups(documents(spark, data_dir), percent)


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    tokenizer = tokenizer_path(ROUND_TRIP_TOKENIZER)
    return bpe.encode(documents(spark, data_dir), tokenizer, decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII in each document, and count matches of the base types, which need no context."""
    kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return _build_span_report(find_pii(documents(spark, data_dir)), kinds)


def score_document_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document for toxicity, holding out one third from training.

    The class prior is the fraction of toxic training labels. Negative labels are not otherwise used.
    """
    docs = documents(spark, data_dir)
    held_out = in_fold(3, 1)
    train_labels = labels(spark, data_dir).filter(~held_out)
    prior = train_labels.agg(F.avg("toxic")).first()[0] or 0.0
    classifier = fit_toxicity(
        docs.filter(~held_out), train_labels.filter("toxic = 1"), prior
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    scored = score_toxicity(docs, classifier)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
