from random import Random

import numpy as np
import pytest

from clinifeed.llm import linking, lookups, near_dedup, queries
from clinifeed.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from clinifeed.llm.sketching import compute_band_count, compute_band_keys, sketches
from tests.llm.corpus import make_docs_df, tokenize_lowercase, generate_text, read_rows
from tests.support import to_multiset, parametrize_data_dirs


def shingles(text):
    tokens = tokenize_lowercase(text)
    return {
        " ".join(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def deduplicate_brute_force(rows, threshold_pct):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [shingles(text) for _, text in rows]
    groups = list(range(len(rows)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if 100 * min(len(left), len(right)) >= threshold_pct * max(
                len(left), len(right), 1
            ):
                overlap = len(left & right)
                if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                    low, high = sorted((groups[i], groups[j]))
                    groups = [low if group == high else group for group in groups]
    return [
        (rows[i][0], len(shingle_sets[i]), rows[root][0], root == i)
        for i, root in enumerate(groups)
    ]


def generate_near_duplicates(num_variants):
    """Generate texts by mutating a few words of earlier ones, many near the similarity threshold."""
    rng = Random(3)
    variants = [generate_text(0, 150).split()]
    for i in range(num_variants):
        variant = list(rng.choice(variants))
        for _ in range(rng.choice([0, 1, 2, 2, 3, 4])):
            variant[rng.randrange(len(variant))] = f"new{i}"
        variants.append(variant)
    rng.shuffle(variants)
    return list(enumerate(map(" ".join, variants)))


@parametrize_data_dirs("typical", "awkward", "empty")
def test_duplicate_groups_match_brute_force(spark, data_dir):
    expected = deduplicate_brute_force(read_rows(data_dir), 85)
    assert to_multiset(queries.near_dedup(spark, data_dir).collect()) == to_multiset(
        expected
    )


def test_splitting_large_cluster_preserves_edges_without_fast_paths(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 6)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(linking, "TASK_LINKS", 0)
    rows = generate_near_duplicates(250)
    groups_df = find_near_duplicate_groups(make_docs_df(spark, rows), 85)
    assert to_multiset(groups_df.collect()) == to_multiset(
        deduplicate_brute_force(rows, 85)
    )


def test_avoids_all_pairs_comparison_for_templated_documents(spark, monkeypatch):
    def confirmed_spy(tiles, shingle_sets, threshold_pct):
        tile_row_counts.append(tiles.count())
        return original_confirmed(tiles, shingle_sets, threshold_pct)

    tile_row_counts = []
    original_confirmed = near_dedup._confirmed
    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 8)
    template = generate_text(0, 200)
    texts = [f"{template} {generate_text(seed, 30)}" for seed in range(1, 600)]
    texts += [f"{text} seen again" for text in texts[:100]]
    # These documents match only on the template, so they share no small LSH bucket.
    texts += [f"{template} {generate_text(seed, 12)}" for seed in range(600, 604)]
    rows = list(enumerate(texts))
    groups_df = find_near_duplicate_groups(make_docs_df(spark, rows), 85)
    assert to_multiset(groups_df.collect()) == to_multiset(
        deduplicate_brute_force(rows, 85)
    )
    assert sum(tile_row_counts) < 3 * len(rows)


def test_links_bucket_members_when_similarity_bound_prunes_their_representative(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 8)
    template = generate_text(0, 200)
    # Only the two short documents meet the threshold, and they share only the template.
    rows = [
        (n, f"{template} {generate_text(n, 12 if n in (100, 200) else 30)}")
        for n in range(1, 600)
    ]
    expected = deduplicate_brute_force(rows, 85)
    assert [
        (doc_id, canonical_id)
        for doc_id, _, canonical_id, is_kept in expected
        if not is_kept
    ] == [(200, 100)]
    groups_df = find_near_duplicate_groups(make_docs_df(spark, rows), 85)
    assert to_multiset(groups_df.collect()) == to_multiset(expected)


def test_keeps_one_row_per_group_and_applies_exact_threshold(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    retained_rows = [
        (1, make_text("a", 80)),
        (3, make_text("b", 79)),
        (4, make_text("b", 100)),
        (5, "Few words"),
    ]
    retained_rows += [
        (7, ""),
        (7, ""),
        (8, None),
        (None, "alone"),
        (2, "another text under this id"),
    ]
    duplicate_rows = [
        (2, make_text("a", 100)),
        (5, "Few words"),
        (6, "few\tWORDS"),
        (None, "few words"),
    ]
    docs = make_docs_df(spark, retained_rows + duplicate_rows)
    deduped_df = drop_near_duplicates(docs)
    assert (
        deduped_df.columns,
        to_multiset(row[:2] for row in deduped_df.collect()),
    ) == (docs.columns, to_multiset(retained_rows))


@pytest.mark.parametrize("size", [1, 10, 5_000])
def test_all_bins_are_filled_and_union_sketch_is_elementwise_minimum(size):
    left, right = np.random.default_rng(size).integers(
        2**63, size=(2, size), dtype=np.uint64
    )
    a, b, union_sketch, empty_sketch = sketches(
        [left, right, np.concatenate([left, right]), left[:0]], 180
    )
    assert (a < empty_sketch).all() and (np.minimum(a, b) == union_sketch).all()


@pytest.mark.parametrize("size", [20, 400])
def test_sketches_estimate_jaccard_similarity_and_lsh_bands_find_all_pairs(size):
    full_sets = np.random.default_rng(1).integers(
        2**63, size=(2_000, size), dtype=np.uint64
    )
    subsets = full_sets[:, : size * 85 // 100]
    estimates = (sketches(full_sets, 180) == sketches(subsets, 180)).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.85, abs=0.003)
    assert estimates.std() < 1.05 * np.sqrt(0.85 * 0.15 / 180)
    num_bands = compute_band_count(85)
    assert (
        (
            compute_band_keys(full_sets, num_bands)
            == compute_band_keys(subsets, num_bands)
        )
        .any(axis=1)
        .all()
    )
