"""Small test corpora. All text is synthetic."""

import re
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "place",
    "score",
    "kept",
    "spans",
    "words",
    "trusted",
    "listed_key",
)

_SYLLABLES = (
    "an",
    "be",
    "ção",
    "di",
    "el",
    "fu",
    "go",
    "hä",
    "in",
    "ko",
    "lu",
    "me",
    "or",
    "ti",
)


def generate_text(seed, num_words):
    """Generate synthetic text in which shorter words recur more often."""
    rng = Random(seed)
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return [word.encode().lower().decode() for word in words(text)]


def make_edge_case_rows():
    """Return rows with nulls, blanks, unusual characters, ties, duplicate rows and IDs, and a very long text."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "One two three four",
        "a\u00a0b \u2003 c\x85 \x1c d\u3000\n e\u180e  f\x00g",
        "ΟΔΥΣΣΕΥΣ İstanbul cafe\u0301 \u0301 😀😀, 漢字. it's we'LL 12345 ...\r\n\r\n",
        "before<|endoftext|> after <|startoftext|>.",
        "x" * 30_000,
        generate_text(0, 60_000),
    ]
    duplicate_row = (-(2**63), generate_text(1, 40))
    extra_rows = [
        (None, generate_text(2, 40)),
        (None, None),
        (2**63 - 1, generate_text(1, 40)),
        (3, generate_text(3, 40)),
    ]
    return [*enumerate(texts), duplicate_row, duplicate_row, *extra_rows]


def _table(rows):
    ids, texts = zip(*rows) if rows else ((), ())
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def make_docs_df(spark, rows, partitions=3):
    """Build a repartitioned documents DataFrame with extra columns to expose name collisions."""
    docs = spark.createDataFrame(_table(list(rows))).repartition(partitions)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("given")))


def write_corpus(data_dir, rows, labels=()):
    """Write a Parquet corpus and return its directory. Labels are ``(doc_id, quality, toxic)``."""
    table = _table(list(rows))
    char_counts = [text and len(text) or 0 for text in table["text"].to_pylist()]
    table = table.append_column("n_chars", pa.array(char_counts, pa.int64()))
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.nulls(len(table), pa.string()))
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(table, Path(data_dir) / "documents.parquet")
    pq.write_table(labels_table, Path(data_dir) / "labels.parquet")
    return str(data_dir)


def read_rows(data_dir, table="documents", value_column="text"):
    """Read ``doc_id`` and ``value_column`` from a corpus table as a list of pairs."""
    columns = pq.read_table(Path(data_dir) / f"{table}.parquet").to_pydict()
    return list(zip(columns["doc_id"], columns[value_column]))
