"""PII detection and redaction tests. All addresses and numbers are fictitious or published examples."""

import re
from hashlib import sha256
from random import Random

import pytest

from clinifeed.llm.pii import find_pii, redact_pii
from clinifeed.llm.queries import personal_data
from tests.llm.corpus import make_docs_df, read_rows, write_corpus
from tests.support import to_multiset, parametrize_data_dirs, get_physical_plan, values


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    luhn_terms = (
        sum(divmod(d * (1 + index % 2), 10))
        for index, d in enumerate(digits(text)[::-1])
    )
    return 13 <= len(digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


@pytest.fixture(scope="module")
def tricky_data(tmp_path_factory):
    rng = Random(1)
    fragments = [
        *"@.. -+(_a😀",
        "b.c",
        "@d.e",
        "1.",
        "0255.",
        "256",
        "00",
        "4111111111111111",
        "+1 555",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
        "é a@b.c 1.2.3.4 " * 3_000,
    ]
    texts.append("0" * 30 + "1.2.3.4.5.6.7.8 and 99999999999999999999.1.1.1")
    return write_corpus(tmp_path_factory.mktemp("personal"), enumerate(texts))


@parametrize_data_dirs("typical", "tricky", "awkward", "empty")
def test_base_pii_types_match_reference_regexes(spark, data_dir):
    expected = []
    for doc_id, text in read_rows(data_dir):
        spans = [
            [
                f"{pii_type}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        digest = sha256(",".join(sum(spans, [])).encode()).hexdigest()
        expected.append((doc_id, *map(len, spans), digest))
    result = personal_data(spark, data_dir)
    assert to_multiset(row[:6] for row in result.collect()) == to_multiset(expected)
    assert not re.search("Python|Exchange", get_physical_plan(result))


def test_redacts_based_on_checksums_and_context(spark):
    expected_redactions = {
        "😀 ann@example.org, 10.0.0.1.": "😀 [EMAIL], [IP].",
        "pay GB82 WEST 1234 5698 7654 32 or DE89370400440532013000": "pay [IBAN] or [IBAN]",
        "SSN 219-09-9999": "SSN [SSN]",
        "call (555) 010-2345": "call [LOCAL_PHONE]",
        "born 31.12.1980": "born [BIRTH_DATE]",
        "4111 1111 1111 1111 12/29": "[ADJOINED_CARD] 12/29",
        "+1 (555) 010-2345 10.20.30.40": "[ADJOINED_PHONE] [IP]",
        "root@10.0.0.1 ends": "[EMAIL] ends",
        "é" * 700 + " a@b.c" * 2_000: "é" * 700 + " [EMAIL]" * 2_000,
    }
    unchanged_texts = [
        None,
        "",
        "GB83 WEST 1234 5698 7654 32",
        "card 4111 1111 1111 1112",
        "219-09-9999 and (555) 010-2345 on 31.12.1980",
        "SSN 000-12-3456, born 31.13.1980",
        "call about invoice 555-010-2345",
    ]
    docs = make_docs_df(spark, enumerate([*expected_redactions, *unchanged_texts]))
    redacted_df = redact_pii(docs)
    assert values(redacted_df, "doc_id", "text") == list(
        enumerate([*expected_redactions.values(), *unchanged_texts])
    )
    assert redacted_df.columns == docs.columns


def test_only_nearby_context_words_affect_score(spark):
    texts = [
        "host 1.2.3.4",
        "1.2.3.4",
        "version 1.2.3.4",
        "host" + " " * 50 + "1.2.3.4",
    ]
    rows = find_pii(make_docs_df(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [row.spans[0].score for row in rows] == [1.0, 0.8, 0.5, 0.8]
