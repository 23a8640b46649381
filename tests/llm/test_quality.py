import re
from collections import Counter
from random import Random

import pytest

from clinifeed.llm import lookups
from clinifeed.llm.quality import assess_quality, fit_log_ratios, filter_by_quality
from clinifeed.llm.queries import quality_rules
from clinifeed.llm.tables import documents, labels, read_trusted_ids
from clinifeed.session import overridden
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    words,
    write_corpus,
)
from tests.support import to_multiset, parametrize_data_dirs, get_physical_plan, values


@pytest.fixture(scope="module")
def repetitive_data(tmp_path_factory):
    rng = Random(1)
    fragments = ["a ", "a\n", "b# ", "\n", "b#\r\n"]
    texts = ("".join(rng.choices(fragments, k=size)) for size in range(150))
    return write_corpus(tmp_path_factory.mktemp("repetitive"), enumerate(texts))


def compute_expected_metrics(text):
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    num_repeated = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    lines = [line for line in text.split("\n") if words(line)]
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(tokens) < 20 or 100 * num_repeated > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


@parametrize_data_dirs("typical", "repetitive", "awkward", "empty")
def test_quality_metrics_match_reference(spark, data_dir):
    result = quality_rules(spark, data_dir)
    rows = result.collect()
    expected = [
        (doc_id, *compute_expected_metrics(text or ""))
        for doc_id, text in read_rows(data_dir)
    ]
    assert to_multiset(row[:7] for row in rows) == to_multiset(expected)
    assert not any(row.kept and row.base_failed for row in rows)
    assert not re.search("Python|Exchange", get_physical_plan(result))


def test_classifies_documents_with_held_out_labels(spark, typical_data):
    docs = documents(spark, typical_data)
    log_ratios = fit_log_ratios(
        docs, read_trusted_ids(spark, typical_data).filter("doc_id % 2 = 0")
    )
    assessed_df = assess_quality(docs, log_ratios)
    held_out = assessed_df.join(
        labels(spark, typical_data).filter("doc_id % 2 = 1"), "doc_id"
    ).collect()
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in held_out if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
    )
    filtered_df = filter_by_quality(docs, log_ratios)
    assert values(filtered_df, "doc_id") == values(assessed_df.filter("kept"), "doc_id")


def test_log_ratios_are_unchanged_when_trusted_ids_exceed_broadcast_limit(
    spark, monkeypatch
):
    docs = make_docs_df(spark, [(n, generate_text(n, 50)) for n in range(20)])
    expected = fit_log_ratios(docs, docs.filter("doc_id < 9"), buckets=64)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 0)
    assert (
        fit_log_ratios(docs, docs.filter("doc_id < 9"), buckets=64)
        == expected
        != [0] * 64
    )


def test_keeps_high_quality_text_with_many_unlabelled_duplicates(spark):
    docs = make_docs_df(
        spark, [(n, generate_text(min(n, 200), 300)) for n in range(300)]
    )
    log_ratios = fit_log_ratios(docs, docs.filter("doc_id < 150"))
    assert filter_by_quality(docs, log_ratios).count() == 300


@pytest.mark.parametrize("broadcast", [True, False])
def test_duplicates_are_weighted_as_one_document_regardless_of_row_count(
    spark, monkeypatch, broadcast
):
    docs = make_docs_df(spark, [(n, generate_text(n, 50)) for n in range(20)]).select(
        "doc_id", "text"
    )
    trusted_df = docs.filter("doc_id < 9")
    expected = fit_log_ratios(docs, trusted_df, buckets=64)
    duplicates_df = docs.filter("doc_id >= 15").selectExpr("doc_id + 20", "text")
    blanks_df = spark.range(100, 400_100).selectExpr("id", "''")
    if not broadcast:
        monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 0)
    with overridden(
        spark, {} if broadcast else {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert (
            fit_log_ratios(
                docs.union(duplicates_df).union(blanks_df), trusted_df, buckets=64
            )
            == expected
        )


def test_filters_by_rules_only_when_no_documents_are_trusted(spark):
    docs = make_docs_df(spark, make_edge_case_rows())
    filtered_df = filter_by_quality(docs, fit_log_ratios(docs, docs.limit(0)))
    expected = [
        row
        for row in make_edge_case_rows()
        if not compute_expected_metrics(row[1] or "")[-1]
    ]
    assert (
        filtered_df.columns,
        to_multiset(row[:2] for row in filtered_df.collect()),
    ) == (docs.columns, to_multiset(expected))
