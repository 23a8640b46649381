"""Tests for secret scanning. All keys and passwords are synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from clinifeed.llm.queries import scan_secrets
from clinifeed.llm.randomness import ENCODINGS, filter_random_candidates
from clinifeed.llm.secret_scan import find_secrets
from tests.llm.corpus import make_docs_df, read_rows, write_corpus
from tests.support import to_multiset, parametrize_data_dirs, get_physical_plan

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


@pytest.fixture(scope="module")
def tricky_data(tmp_path_factory):
    rng = Random(1)
    fragments = [
        "Token",
        "api_key",
        "=",
        ": ",
        " ",
        "'",
        "AKIA",
        "ABCDEFG2",
        "0123456789ab",
        "x",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += ["token: token: abcdefg", "f" * 50_000, "é secret=abcdef " * 3_000]
    return write_corpus(tmp_path_factory.mktemp("secrets"), enumerate(texts))


def detect_random_strings(spark, texts):
    rows = find_secrets(make_docs_df(spark, enumerate(texts))).collect()
    spans = ((texts[row.doc_id], span) for row in rows for span in row.spans)
    return [
        text[span.start : span.end] for text, span in spans if span.kind == "random"
    ]


@parametrize_data_dirs("typical", "tricky", "awkward", "empty")
def test_known_format_detection_matches_reference_regexes(spark, data_dir):
    expected = []
    for doc_id, text in read_rows(data_dir):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = (
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        )
        digest = sha256(",".join(span[2] for span in spans).encode()).hexdigest()
        expected.append((doc_id, *counts, digest))
    result_df = scan_secrets(spark, data_dir)
    assert to_multiset(row[:5] for row in result_df.collect()) == to_multiset(expected)
    assert not re.search("Python|Exchange", get_physical_plan(result_df))


def test_random_key_detection_meets_target_recall_across_encodings(spark):
    rng = Random(2)
    alphabets = [alphabet for _, alphabet in ENCODINGS.values()] * 60
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(30, 90))) for alphabet in alphabets
    ]
    detected = set(detect_random_strings(spark, [f"Use “{key}” here." for key in keys]))
    assert sum(key in detected for key in keys) >= 0.95 * len(keys)


def test_structured_strings_are_not_flagged_as_random(spark):
    structured_strings = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "THE_LONGEST_CONSTANT_NAME_OF_ALL",
        "/usr/local/share/applications/editor",
        "deadbeef" * 5,
        "0123456789abcdef" * 3,
        "08192a3b4c5d6e7f" * 3,
        "0" * 40,
    ]
    key = "q7Zk2LmX9vB4nR8tY1cW5eH3"
    texts = [
        *structured_strings,
        " ".join([*structured_strings, f"some/very/long/and/plain/path/to/the/{key}"]),
    ]
    assert detect_random_strings(spark, texts) == [key]


def test_fdr_control_uses_step_up_procedure_weighted_toward_short_strings(spark):
    def get_retained_p_values(*candidates):
        struct_exprs = (
            f"named_struct('start', 0, 'end', {length}, 'p', {p}D)"
            for length, p in candidates
        )
        return (
            spark.range(1)
            .select(
                filter_random_candidates(F.array(*map(F.expr, struct_exprs)), 0.1)["p"]
            )
            .first()[0]
        )

    assert get_retained_p_values((30, 0.04), (30, 0.06), (30, 0.5)) == [0.5]
    assert get_retained_p_values((30, 0.04), (30, 0.07), (30, 0.5)) == [0.04, 0.07, 0.5]
    assert get_retained_p_values((25, 0.07), (400, 0.5)) == [0.5]
    assert get_retained_p_values((400, 0.03), (25, 0.5)) == [0.03, 0.5]
