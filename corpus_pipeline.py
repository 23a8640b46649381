"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` is the corpus directory. Every stage except the last preserves its input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinifeed import build_session
from clinifeed.llm.exact_dedup import drop_exact_duplicates
from clinifeed.llm.near_dedup import drop_near_duplicates
from clinifeed.llm.packing import pack_documents
from clinifeed.llm.pii import redact_pii
from clinifeed.llm.quality import fit_log_ratios, filter_by_quality
from clinifeed.llm.queries import PACKING_TOKENIZER
from clinifeed.llm.subwords import tokenizer_path
from clinifeed.llm.tables import documents, read_trusted_ids
from clinifeed.sources.workspace import materialize, new_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or dissimilar to those labelled good."""
    return filter_by_quality(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and adjust ``n_chars`` by the change in text length."""
    if "n_chars" not in docs.columns:
        return redact_pii(docs)
    n_chars = F.col("n_chars")
    text_length = F.zeroifnull(F.length("text"))
    redacted_df = redact_pii(docs.withColumn("n_chars", n_chars - text_length))
    return redacted_df.withColumn("n_chars", n_chars + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences; return one row per document chunk."""
    chunks_df = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("personal_data", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared folder as Parquet."""
    folder = new_folder(spark, "corpus")
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
