"""Detect secrets in text, using regexes for known formats and randomness tests for the rest.

The scan is built entirely from column expressions, so it needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.llm.columns import let, text_or_empty
from clinifeed.llm.randomness import (
    detect_alphabet,
    randomness_p_value,
    filter_random_candidates,
)
from clinifeed.llm.spans import find_spans, span

FORMAT_KINDS = ("assign", "access", "hex")
KINDS = (*FORMAT_KINDS, "random")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_PATTERN = "[0-9a-f]{24,}"

# The second pattern finds keys that follow a prefix or are embedded in a path.
CANDIDATE_PATTERNS = ("[A-Za-z0-9+/_-]{20,}", "[A-Za-z0-9]{20,}")
MIN_BITS = 96
FALSE_DISCOVERY_RATE = 0.02


def find_secret_spans(
    text: Column, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Column:
    """Return secret spans sorted by start, then by ``KINDS`` order. Different kinds may overlap.

    An ``assign`` span runs from the keyword to the end of the value. A ``random`` span is a string
    that can encode at least ``MIN_BITS`` and is not rejected by the randomness tests. The false
    discovery rate of those rejections is controlled across the candidates of each text.
    """

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def to_sortable_spans(kind: str, matches: Column) -> Column:
        rank = F.lit(KINDS.index(kind)).alias("rank")
        return F.transform(
            matches,
            lambda m: F.struct(
                m["start"].alias("at"), rank, span(kind, m).alias("span")
            ),
        )

    assignment_spans = to_sortable_spans(
        "assign", F.filter(find_spans(text, ASSIGNMENT_PATTERN), has_long_value)
    )
    long_token_spans = F.concat(
        to_sortable_spans("access", find_spans(text, ACCESS_KEY_PATTERN)),
        to_sortable_spans("hex", find_spans(text, HEX_PATTERN)),
        to_sortable_spans("random", _find_random_strings(text, false_discovery_rate)),
    )
    other_spans = F.when(text.rlike(CANDIDATE_PATTERNS[0]), long_token_spans).otherwise(
        F.array()
    )
    return F.sort_array(F.concat(assignment_spans, other_spans))["span"]


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including rows with null or duplicate ids.

    Null and empty texts have no spans. Other columns are ignored.
    """
    return docs.select(
        "doc_id",
        find_secret_spans(text_or_empty(), false_discovery_rate).alias("spans"),
    )


def _find_random_strings(text: Column, false_discovery_rate: float) -> Column:
    def score_match(match: Column) -> Column:
        value = match["value"]

        def compute_p_value(alphabet: Column) -> Column:
            bits = F.length(value) * F.log2(F.length(alphabet))
            return F.when(bits >= MIN_BITS, randomness_p_value(value, alphabet))

        return span(
            "random", match, let(detect_alphabet(value), compute_p_value).alias("p")
        )

    def deduplicate_sorted(matches: Column) -> Column:
        return F.filter(
            matches, lambda match, i: ~match.eqNullSafe(F.get(matches, i - 1))
        )

    sorted_matches = F.sort_array(
        F.concat(*(find_spans(text, pattern) for pattern in CANDIDATE_PATTERNS))
    )
    candidates = F.transform(let(sorted_matches, deduplicate_sorted), score_match)
    return filter_random_candidates(
        F.filter(candidates, lambda x: x["p"].isNotNull()), false_discovery_rate
    )
