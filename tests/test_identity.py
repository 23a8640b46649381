"""Tests for entity resolution across customer IDs. All customers are synthetic."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations, product
from random import Random

from clinifeed.catalog import get_expected_sql
from clinifeed.identity import matching, queries
from clinifeed.sources import inputs
from tests.support import (
    assert_matches_sql,
    run_reference_sql,
    parametrize_data_dirs,
    staged,
    values,
    write_tables,
)


def compute_agreement_vector(left, right):
    return tuple(
        left[field] is not None and left[field] == right[field]
        for field in matching.FIELDS
    )


def test_finds_all_short_name_pairs_at_edit_distance_one(spark, tmp_path):
    names = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product("aé😀", repeat=length)
    ]
    rows = [
        staged(n, customer_id=str(n), customer_name=name)
        for n, name in enumerate(names * 2)
    ]
    data_dir = write_tables(tmp_path, staging_rows=rows)
    job = queries.similar_customers
    assert_matches_sql(job(spark, data_dir), get_expected_sql(job), data_dir)


def test_ids_are_linked_transitively_across_name_changes(spark, tmp_path):
    rows = [
        staged(
            2 * n + step,
            customer_id=f"{n * 7 % 40:02d}",
            customer_name=f"Name {n + step}",
        )
        for n in range(40)
        for step in (0, 1)
    ]
    rows.append(staged(99, customer_id="no dob", customer_name="Name 1", dob=None))
    linked_df = queries.link_customer_ids(
        spark, write_tables(tmp_path, staging_rows=rows)
    )
    assert Counter(values(linked_df, "person_id", "id_count")) == {
        ("00", 40): 40,
        ("no dob", 1): 1,
    }


@parametrize_data_dirs("small", "awkward")
def test_agreement_pattern_counts_match_brute_force_pairwise_comparison(
    spark, data_dir
):
    profiles_df = matching.profiles(inputs.staging_rows(spark, data_dir))
    expected = Counter(
        compute_agreement_vector(*pair)
        for pair in combinations(profiles_df.collect(), 2)
    )
    assert Counter(matching.count_agreement_patterns(profiles_df)) == expected


def test_learned_weights_detect_injected_duplicate_accounts(spark, tmp_path):
    rng = Random(5)

    def generate_profile():
        doctor_id = rng.randrange(60)
        return {
            "customer_name": f"Person {rng.randrange(20_000)}",
            "dob": date(1940, 1, 1) + timedelta(rng.randrange(25_000)),
            "open_date": date(2012, 1, 1) + timedelta(rng.randrange(4_000)),
            "state": f"S{doctor_id // 6}",
            "dr_name": f"Doctor {doctor_id}",
        }

    profiles = [generate_profile() for _ in range(3_000)]
    rows = [
        staged(n, customer_id=f"{n}a", **profile) for n, profile in enumerate(profiles)
    ]
    field_groups = [["open_date"], ["state", "dr_name"], ["customer_name"], ["dob"], []]
    for n, original in enumerate(profiles[:450]):
        name = original["customer_name"]
        changed_fields = (
            rng.choice(field_groups) if n < 300 else ["open_date", "state", "dr_name"]
        )
        duplicate = original | {
            field: value
            for field, value in generate_profile().items()
            if field in changed_fields
        }
        if n >= 400:
            rows.append(staged(-n - 5_000, customer_id=f"{n}b", **duplicate))
            duplicate["customer_name"] = generate_profile()["customer_name"]
        elif n >= 300:
            duplicate["customer_name"] = (
                name[:3] + rng.choice(["", "x", "sx"]) + name[4:]
            )
        rows.append(staged(-n - 1, customer_id=f"{n}b", **duplicate))
    matched_df = queries.train_and_match_customers(
        spark, write_tables(tmp_path, staging_rows=rows)
    )
    assert matched_df.count() == 3_450
    predicted_pairs = set(
        values(
            matched_df.filter("person_id != customer_id"), "person_id", "customer_id"
        )
    )
    true_pairs = [(f"{n}a", f"{n}b") for n in range(450)]
    assert len(predicted_pairs & set(true_pairs)) >= 0.97 * len(predicted_pairs)
    field_change_pairs = true_pairs[:300]
    typo_pairs = true_pairs[300:400]
    former_name_pairs = true_pairs[400:]
    for pairs in (field_change_pairs, typo_pairs, former_name_pairs):
        assert len(predicted_pairs & set(pairs)) >= 0.97 * len(pairs)


@parametrize_data_dirs("typical", "large")
def test_ids_that_differ_only_in_padding_are_mostly_matched(spark, data_dir):
    """IDs are not model features, so padding variants of an ID serve as held-out true matches."""
    variants_by_normalized_id = {}
    for (customer_id,) in run_reference_sql(
        data_dir, "SELECT DISTINCT customer_id FROM staging_rows ORDER BY 1"
    ):
        variants_by_normalized_id.setdefault(
            customer_id.strip().lstrip("0"), []
        ).append(customer_id)
    true_pairs = [
        pair
        for ids in variants_by_normalized_id.values()
        for pair in combinations(ids, 2)
    ]
    matched_df = queries.train_and_match_customers(spark, data_dir)
    person_id_by_customer = dict(values(matched_df, "customer_id", "person_id"))
    assert sum(
        person_id_by_customer[a] == person_id_by_customer[b] for a, b in true_pairs
    ) >= 0.75 * len(true_pairs)
