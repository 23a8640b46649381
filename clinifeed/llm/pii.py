"""PII detection using regex matching, checksum validation and context-based scoring.

All logic is built from column expressions, so a scan requires no shuffle.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.llm.columns import let, total, text_or_empty
from clinifeed.llm.spans import (
    extract_excerpt,
    find_spans,
    split_pages,
    redact_spans,
    span,
)

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

# Texts without any of these characters can be skipped.
PREFILTER_PATTERN = "[0-9@]"

CARD_CONTEXT_WORDS = "card|credit|debit|visa|mastercard|amex"
PHONE_CONTEXT_WORDS = "phone|telephone|tel|mobile|fax|call"
# Words indicating that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version|release|build|order|invoice|serial|part|sku|isbn|tracking"
)


class Recognizer(NamedTuple):
    """Detection rule for one PII type. ``score`` applies to a validated match with no context."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context_words: str


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _always_true(value: Column) -> Column:
    return F.lit(True)


def is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn check."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    digits = _extract_digits(value)
    checksum = total(
        F.transform(F.split(F.reverse(digits), ""), compute_luhn_term),
        lambda term: term,
    )
    return F.length(digits).between(13, 19) & (checksum % 10 == 0)


def is_iban(value: Column) -> Column:
    """Check that the value has 15 to 34 characters and passes the ISO 7064 mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_issued_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|^...[ -]?00|0000$")


def _is_date(value: Column) -> Column:
    date_formats = ("yyyyMMdd", "ddMMyyyy", "MMddyyyy")
    return F.coalesce(
        *(F.try_to_date(_extract_digits(value), fmt) for fmt in date_formats)
    ).isNotNull()


_LOCAL_PHONE_PATTERN = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
_GROUPED_CARD_PATTERN = r"(?:[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3})"

# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and avoid JVM stack overflows on very long runs of letters or digits.
# These four score high enough to meet the default minimum even with negative context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_true,
        0.9,
        "e-?mail|mailto|contact|write",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        0.8,
        "ip|host|client|login|address",
    ),
    Recognizer(
        "card", r"[0-9](?:[\x20-]?[0-9])++", is_card_number, 0.8, CARD_CONTEXT_WORDS
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone_number,
        0.8,
        PHONE_CONTEXT_WORDS,
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        is_iban,
        0.8,
        "iban|account|bank|transfer",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        _is_issued_ssn,
        0.4,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "local_phone",
        rf"(?=[(0-9])(?<![\w+-])(?<![0-9][ .]){_LOCAL_PHONE_PATTERN}\b",
        _always_true,
        0.4,
        PHONE_CONTEXT_WORDS,
    ),
    # The base patterns also consume an adjacent number, such as an expiry date, and fail validation.
    Recognizer(
        "adjoined_card",
        rf"(?=[0-9])(?:(?<=[0-9][ -]){_GROUPED_CARD_PATTERN}\b|\b{_GROUPED_CARD_PATTERN}(?=[ -][0-9]))",
        is_card_number,
        0.6,
        CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "adjoined_phone",
        rf"\+[0-9]{{1,3}} {_LOCAL_PHONE_PATTERN}(?=[ ().-]+[0-9])",
        _always_true,
        0.6,
        PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "birth_date",
        r"[0-9](?<!\w.)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]([./])[0-9]{2}\1[0-9]{4})\b",
        _is_date,
        0.2,
        "born|birth|birthday|dob",
    ),
)


def find_pii_spans(text: Column, min_score: float = MIN_SCORE) -> Column:
    """Return PII spans with their ``score``, ordered by recognizer and then by start offset.

    A match that fails validation is dropped, and no shorter match is tried in its place.
    """
    spans = F.concat(
        *(_apply_recognizer(text, recognizer) for recognizer in RECOGNIZERS)
    )
    accepted_spans = F.filter(spans, lambda candidate: candidate["score"] >= min_score)
    return F.when(text.rlike(PREFILTER_PATTERN), accepted_spans).otherwise(F.array())


def find_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicates and rows with null ids.

    Null and empty texts have no spans. Other columns are ignored.
    """
    return docs.select(
        "doc_id", find_pii_spans(text_or_empty(), min_score=min_score).alias("spans")
    )


def redact_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``.

    All rows and columns are preserved, and a null text stays null.
    """
    spans = find_pii_spans(text_or_empty(), min_score=min_score)
    return docs.withColumn("text", redact_spans(F.col("text"), spans))


def _apply_recognizer(text: Column, recognizer: Recognizer) -> Column:
    def score_context(context: Column) -> Column:
        positive, negative = (
            context.rlike(rf"(?i)\b(?:{words})\b").cast("int")
            for words in (recognizer.context_words, NEGATIVE_CONTEXT_WORDS)
        )
        return positive - negative

    def score_match(match: Column, pages: Column) -> Column:
        before = extract_excerpt(pages, match["start"] - CONTEXT_CHARS, match["start"])
        after = extract_excerpt(pages, match["end"], match["end"] + CONTEXT_CHARS)
        score = recognizer.score + CONTEXT_WEIGHT * let(
            F.concat_ws(" ", before, after), score_context
        )
        return span(
            recognizer.kind,
            match,
            F.round(F.least(score, F.lit(1.0)), 2).alias("score"),
        )

    def score_matches(matches: Column) -> Column:
        text_pages = F.when(F.size(matches) > 0, split_pages(text))
        return let(
            text_pages,
            lambda pages: F.transform(matches, lambda match: score_match(match, pages)),
        )

    candidates = find_spans(text, recognizer.pattern)
    return let(
        F.filter(candidates, lambda match: recognizer.confirm(match["value"])),
        score_matches,
    )
