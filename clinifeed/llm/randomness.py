"""Statistical randomness tests for strings, implemented as column expressions."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinifeed.llm.columns import count_chars, let, total

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Pattern and alphabet for each encoding, narrowest first. A single-case string with no digits is
# far more likely to be a word than base32 or base36, so it is tested against the mixed-case alphabet.
ENCODINGS = {
    "decimal": ("[0-9]+", digits),
    "hex": ("[0-9a-f]+", digits + "abcdef"),
    "upper hex": ("[0-9A-F]+", digits + "ABCDEF"),
    "base32": ("(?=.*[2-7])[A-Z2-7]+", "234567" + ascii_uppercase),
    "base36": ("(?=.*[0-9])[0-9a-z]+", digits + ascii_lowercase),
    "upper base36": ("(?=.*[0-9])[0-9A-Z]+", digits + ascii_uppercase),
    "base62": ("[0-9A-Za-z]+", _BASE62),
    "base64": ("[0-9A-Za-z+/]+", "+/" + _BASE62),
    "base64url": ("[0-9A-Za-z_-]+", "-_" + _BASE62),
}
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")

# Scale and polynomial coefficients of the normal tail approximation (Abramowitz and Stegun 26.2.16).
_TAIL_SCALE = 0.33267
_TAIL_TERMS = (0.4361836, -0.1201676, 0.9372980)


def detect_alphabet(value: Column) -> Column:
    """Return the alphabet of the narrowest matching encoding, or null if none matches."""
    matches = (
        F.when(value.rlike(f"^{pattern}$"), alphabet)
        for pattern, alphabet in ENCODINGS.values()
    )
    return F.coalesce(*matches)


def randomness_p_value(value: Column, alphabet: Column) -> Column:
    """Return the Bonferroni-combined p-value for the null hypothesis of uniform draws from ``alphabet``."""

    def combine_p_values(sums: Column) -> Column:
        stddev = F.sqrt(F.octet_length(value) - 1)
        rank_variance = (F.pow(F.length(alphabet), 2) - 1) / 12
        # Runs test: each symbol switches to the other half of the alphabet with probability 1/2.
        runs_p = 2 * _normal_tail(F.abs(sums["signs"]) / stddev)
        correlation_p = 2 * _normal_tail(
            F.abs(sums["products"]) / rank_variance / stddev
        )
        uniformity_p_values = (
            test(value, alphabet)
            for test in (_symbol_uniformity_p_value, _class_uniformity_p_value)
        )
        p_values = (*uniformity_p_values, runs_p, correlation_p)
        return F.least(F.least(*p_values) * len(p_values), F.lit(1.0))

    return let(_serial_correlation_sums(value, alphabet), combine_p_values)


def filter_random_candidates(candidates: Column, false_discovery_rate: float) -> Column:
    """Filter an array of ``start, end, p`` structs to those where randomness is not rejected.

    Uses the weighted Benjamini-Hochberg procedure, so the expected fraction of rejected strings
    that are actually random is at most ``false_discovery_rate``. Short strings get higher weights
    because the tests have the least power on them.
    """

    def get_weight(candidate: Column) -> Column:
        return 1 / F.sqrt(candidate["end"] - candidate["start"])

    def apply_step_up(family: Column, alpha: Column) -> Column:
        sorted_p_values = F.sort_array(
            F.transform(family, lambda x: x["p"] / get_weight(x))
        )
        rejected = F.filter(
            sorted_p_values, lambda weighted_p, rank: weighted_p <= (rank + 1) * alpha
        )
        return let(
            F.coalesce(F.array_max(rejected), F.lit(-1.0)),
            lambda cutoff: F.filter(family, lambda x: x["p"] / get_weight(x) > cutoff),
        )

    def control_fdr(family: Column) -> Column:
        scaled_alpha = F.try_divide(
            F.lit(false_discovery_rate), total(family, get_weight, "double")
        )
        return let(scaled_alpha, lambda alpha: apply_step_up(family, alpha))

    return let(candidates, control_fdr)


def _symbol_uniformity_p_value(value: Column, alphabet: Column) -> Column:
    length = F.octet_length(value)
    alphabet_size = F.length(alphabet)
    sum_squared_counts = total(
        F.split(alphabet, ""),
        lambda symbol: F.pow(length - F.octet_length(F.replace(value, symbol)), 2),
        "double",
    )
    return _chi_squared_tail(
        sum_squared_counts * alphabet_size / length - length, alphabet_size - 1
    )


def _class_uniformity_p_value(value: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value over digit, uppercase, lowercase and punctuation counts.

    Unlike the per-symbol test, this has enough power to reject short strings.
    """

    def chi_squared_term(char_class: Column) -> Column:
        expected = (
            count_chars(alphabet, char_class)
            / F.length(alphabet)
            * F.octet_length(value)
        )
        return F.pow(count_chars(value, char_class) - expected, 2) / expected

    def compute_p_value(classes: Column) -> Column:
        p_value = _chi_squared_tail(
            total(classes, chi_squared_term, "double"), F.size(classes) - 1
        )
        return F.when(F.size(classes) > 1, p_value).otherwise(1.0)

    all_classes = F.array(*map(F.lit, _CHARACTER_CLASSES))
    return let(
        F.filter(all_classes, lambda char_class: F.rlike(alphabet, char_class)),
        compute_p_value,
    )


def _serial_correlation_sums(value: Column, alphabet: Column) -> Column:
    """Sum the ``products`` of adjacent symbols' centred ranks, and the ``signs`` of those products.

    Bytes are read by position to avoid splitting a very long string into an array of characters.
    """

    def build_state(rank: Column, signs: Column, products: Column) -> Column:
        return F.struct(
            rank.alias("rank"), signs.alias("signs"), products.alias("products")
        )

    def aggregate_bytes(data: Column) -> Column:
        def update_state(acc: Column, position: Column) -> Column:
            symbol = F.substring(data, position, 1).cast("string")
            rank = F.instr(alphabet, symbol) - (F.octet_length(alphabet) + 1) / 2
            product = acc["rank"] * rank
            return build_state(
                rank, acc["signs"] + F.signum(product), acc["products"] + product
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.length(data)),
            build_state(*[F.lit(0.0)] * 3),
            update_state,
        )

    return let(value.cast("binary"), aggregate_bytes)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        polynomial = sum(
            coefficient * F.pow(t, power)
            for power, coefficient in enumerate(_TAIL_TERMS, 1)
        )
        upper_tail = polynomial * F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        return F.abs((z < 0).cast("int") - upper_tail)

    return let(z_score, approximate_tail)
