"""Unsupervised probabilistic record linkage for customer ids.

Fits a Fellegi-Sunter model with expectation-maximisation (EM). Training needs only the number of id
pairs per agreement pattern. These counts are derived from group sizes, so the model trains on all
pairs without generating them.

Name variants are handled by fuzzy matching: ids with the same birth date are grouped if any of
their historical names are equal or one edit apart.
"""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from itertools import compress, product
from math import log2

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.functions.text import comparable_name, strip
from clinifeed.identity.linking import assign_person_ids
from clinifeed.identity.records import build_master_records
from clinifeed.identity.similar import find_similar_links
from clinifeed.operators.groups import filter_duplicate_groups
from clinifeed.operators.joins import skew_safe_join
from clinifeed.sources.warehouse import Warehouse
from clinifeed.sources.workspace import materialize, new_folder, scratch_folder

FIELDS = ("name", "dob", "open_date", "state", "doctor", "variant")
AgreementPattern = tuple[bool, ...]
AGREEMENT_PATTERNS: list[AgreementPattern] = list(
    product((False, True), repeat=len(FIELDS))
)

# A doctor practises in one state, so state and doctor form one comparison with four outcomes.
# Spelling is compared only when birth dates match and names differ: 1 = unrelated, 2 = variant.
COMPARISONS = ("name", "dob", "open_date", "practice", "spelling")
_OUTCOMES = np.array(
    [
        (name, dob, opened, state + 2 * doctor, (dob and not name) * (1 + variant))
        for name, dob, opened, state, doctor, variant in AGREEMENT_PATTERNS
    ]
)
_INITIAL_PROBABILITIES = (
    (0.1, 0.9),
    (0.1, 0.9),
    (0.5, 0.5),
    (0.4, 0.1, 0.1, 0.4),
    (1, 0.5, 0.5),
)
VARIANTS_PER_NAME = 30
_FIT_ITERATIONS = 5_000
_MODEL_KEY = "models.customer_match"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatchModel:
    """Models the log2 odds that two ids match as a prior plus one weight per comparison outcome."""

    prior_weight: float
    weights: dict[str, list[float]]

    def weight(self, pattern: AgreementPattern) -> float:
        outcomes = _OUTCOMES[AGREEMENT_PATTERNS.index(pattern)]
        partial_weights = (
            self.weights[name][outcome] for name, outcome in zip(COMPARISONS, outcomes)
        )
        return self.prior_weight + sum(partial_weights)

    def probability(self, pattern: AgreementPattern) -> float:
        return 1 / (1 + 2 ** -self.weight(pattern))


def profiles(history: DataFrame) -> DataFrame:
    """Return each customer id's normalised master record fields and name ``variant`` group."""
    latest = build_master_records(history).select(
        "customer_id",
        comparable_name("customer_name").alias("name"),
        "dob",
        "open_date",
        strip("state").alias("state"),
        comparable_name("dr_name").alias("doctor"),
    )
    latest = materialize(latest, new_folder(history.sparkSession, "profiles"))
    names = history.select(
        "customer_id", comparable_name("customer_name").alias("name")
    ).distinct()
    identities_df = names.join(latest.select("customer_id", "dob"), "customer_id")
    with scratch_folder(history.sparkSession) as scratch:
        identities_df = materialize(
            identities_df.filter("name != '' AND dob IS NOT NULL"), scratch
        )
        grouped = assign_person_ids(latest, find_similar_links(identities_df))
    return grouped.selectExpr(
        *latest.columns, "if(id_count > 1, person_id, NULL) AS variant"
    )


def count_agreement_patterns(customers: DataFrame) -> dict[AgreementPattern, int]:
    """Count the profile pairs with each exact agreement pattern. Nulls never match.

    Group sizes give the number of pairs that agree on at least a set of fields. Exact counts are
    then derived by inclusion-exclusion.
    """
    keys = F.posexplode(F.array(*map(_blocking_key, AGREEMENT_PATTERNS))).alias(
        "pattern", "key"
    )
    groups = (
        customers.select(keys)
        .filter("key IS NOT NULL")
        .groupBy("pattern", "key")
        .count()
    )
    ordered_pairs = F.expr("sum(CAST(count AS decimal(18)) * (count - 1))")
    totals = groups.filter("count > 1").groupBy("pattern").agg(ordered_pairs).collect()
    inclusive_counts = {
        AGREEMENT_PATTERNS[index]: int(count) // 2 for index, count in totals
    }
    return {
        pattern: sum(
            (-1) ** (sum(superset) - sum(pattern)) * count
            for superset, count in inclusive_counts.items()
            if _is_superset(superset, pattern)
        )
        for pattern in AGREEMENT_PATTERNS
    }


def fit(counts: Mapping[AgreementPattern, int]) -> MatchModel:
    """Estimate match (m) and non-match (u) probabilities with EM and convert them to weights.

    Three constraints keep the match class from converging on ids that merely share attributes:
    name and birth date each agree in at least half of matches, matches do not outnumber ids, and
    among non-matches name variants are at most ``VARIANTS_PER_NAME`` times as likely as equal names.
    """
    pair_counts = np.array(
        [counts[pattern] for pattern in AGREEMENT_PATTERNS], dtype=float
    )
    total = pair_counts.sum() + 2
    max_matches = min((2 * total) ** 0.5, total / 2)
    num_matches = max_matches / 10
    m_probs = [np.array(initial) for initial in _INITIAL_PROBABILITIES]
    u_probs, previous_counts = _estimate_outcome_probabilities(pair_counts), -1
    for _ in range(_FIT_ITERATIONS):
        ratios = [
            (m / u)[_OUTCOMES[:, i]] for i, (m, u) in enumerate(zip(m_probs, u_probs))
        ]
        odds = num_matches / (total - num_matches) * np.prod(ratios, axis=0)
        match_counts = pair_counts * odds / (1 + odds)
        if np.allclose(match_counts, previous_counts, rtol=1e-7):
            break
        previous_counts = match_counts
        num_matches = float(np.clip(match_counts.sum(), 0.01, max_matches))
        m_probs, u_probs = _estimate_outcome_probabilities(
            match_counts
        ), _estimate_outcome_probabilities(pair_counts - match_counts)
        for comparison_index in (0, 1):
            agreement_prob = max(m_probs[comparison_index][1], 0.5)
            m_probs[comparison_index] = np.array([1 - agreement_prob, agreement_prob])
        variant_prob = min(u_probs[-1][2], VARIANTS_PER_NAME * u_probs[0][1])
        u_probs[-1][1:] = 1 - variant_prob, variant_prob
    else:
        logger.warning(
            "the match weights were still moving after %d steps", _FIT_ITERATIONS
        )
    weights = (np.log2(m / u).tolist() for m, u in zip(m_probs, u_probs))
    return MatchModel(
        log2(num_matches / (total - num_matches)), dict(zip(COMPARISONS, weights))
    )


def _estimate_outcome_probabilities(pair_counts: np.ndarray) -> list[np.ndarray]:
    *counts, spelling_counts = (
        np.bincount(outcomes, pair_counts) + 0.5 for outcomes in _OUTCOMES.T
    )
    spelling_probs = np.append(1, spelling_counts[1:] / spelling_counts[1:].sum())
    return [*(count / count.sum() for count in counts), spelling_probs]


def train(warehouse: Warehouse, customers: DataFrame) -> None:
    """Fit the model on the output of ``profiles`` and store it."""
    warehouse.record(_MODEL_KEY, asdict(fit(count_agreement_patterns(customers))))


def load_model(warehouse: Warehouse) -> MatchModel:
    """Load the latest model stored by ``train``."""
    return MatchModel(**warehouse.progress(_MODEL_KEY))


def find_matches(
    customers: DataFrame, model: MatchModel, threshold: float = 0.9
) -> DataFrame:
    """Return links between ids whose match probability is at least ``threshold``.

    Blocks on the minimal agreement patterns that meet the threshold. All ids in a block match, so
    each is linked only to the block's lowest id. Every matching pair is at most two links apart.
    """
    match_patterns = [
        p for p in AGREEMENT_PATTERNS if any(p) and model.probability(p) >= threshold
    ]
    minimal_patterns = [
        p
        for p in match_patterns
        if not any(q != p and _is_superset(p, q) for q in match_patterns)
    ]
    keys = F.array(*map(_blocking_key, minimal_patterns)).cast("array<bigint>")
    keyed = customers.select(F.explode(keys).alias("key"), "customer_id").filter(
        "key IS NOT NULL"
    )
    links = (
        filter_duplicate_groups(keyed, ["key"], "customer_id")
        .filter("customer_id != least_member")
        .selectExpr("least_member AS customer_id_a", "customer_id AS customer_id_b")
        .distinct()
    )
    candidates = materialize(
        links, new_folder(customers.sparkSession, "match-candidates")
    )
    return _score_links(candidates, customers, model).filter(
        F.col("match_probability") >= threshold
    )


def people(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Return each id's ``person_id`` and highest-weight link to a lower id.

    ``links`` is the output of ``find_matches``.
    """
    a, b = "customer_id_a", "customer_id_b"
    detail_cols = links.drop(a, b, "match_weight").columns
    best_match = F.max(
        F.struct("match_weight", F.col(a).alias("matched_id"), *detail_cols)
    ).alias("best")
    best_links = (
        links.groupBy(b).agg(best_match).select(F.col(b).alias("customer_id"), "best.*")
    )
    grouped = assign_person_ids(
        customers.select("customer_id"), links.select(a, b).toDF("a", "b")
    )
    return grouped.join(best_links, "customer_id", "left")


def _score_links(
    links: DataFrame, customers: DataFrame, model: MatchModel
) -> DataFrame:
    """Score each link on its actual field values, so hash collisions do not count as agreement."""
    profile_structs = customers.select("customer_id", F.struct(*FIELDS))
    a, b = links.columns
    links = skew_safe_join(links, profile_structs.toDF(a, "a"), a, "inner", spread_by=b)
    links = links.join(profile_structs.toDF(b, "b"), b)
    compared = links.selectExpr(
        "customer_id_a",
        "customer_id_b",
        *(f"coalesce(a.{name} = b.{name}, false) AS same_{name}" for name in FIELDS),
    )
    pattern_index = sum(
        F.col(f"same_{name}").cast("int") * 2**bit
        for bit, name in enumerate(reversed(FIELDS))
    )
    weight = F.get(
        F.lit([model.weight(pattern) for pattern in AGREEMENT_PATTERNS]), pattern_index
    )
    return compared.withColumns(
        {"match_weight": weight, "match_probability": 1 / (1 + 2**-weight)}
    )


def _blocking_key(pattern: AgreementPattern) -> Column:
    """Hash the pattern index and the values of its fields, or return null if any value is null."""
    names = list(compress(FIELDS, pattern))
    all_not_null = " AND ".join(["true", *(f"{name} IS NOT NULL" for name in names)])
    values = ", ".join([str(AGREEMENT_PATTERNS.index(pattern)), *names])
    return F.expr(f"CASE WHEN {all_not_null} THEN xxhash64({values}) END")


def _is_superset(candidate: AgreementPattern, pattern: AgreementPattern) -> bool:
    return all(
        in_candidate or not in_pattern
        for in_candidate, in_pattern in zip(candidate, pattern)
    )
