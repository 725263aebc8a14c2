"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import math
import random
import string
from itertools import combinations

import numpy as np
import pytest

from carbontally.llm import near_dedup
from carbontally.llm.jobs import near_duplicates
from carbontally.llm.minhash import (
    NUM_POSITIONS,
    CirculantMinHash,
    permutations,
    hash_shingles,
)
from carbontally.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.comparison import assert_same_rows, assert_same_table
from tests.conftest import CLUSTER_LIKE_SETTINGS
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    prose,
    read_document_texts,
    with_conflicting_columns,
    split_words,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_dedup(
    texts: dict, shingle_words: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text and text.translate(LOWER))
        starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
        shingles[doc_id] = {" ".join(words[i : i + shingle_words]) for i in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                groups.update(
                    dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
                )
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def test_sample_data_matches_brute_force(spark, medium_dir):
    expected = brute_force_near_dedup(read_document_texts(medium_dir), 3, 85)
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert_same_rows(near_duplicates(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_SETTINGS], ids=["broadcast", "salted"]
)
def test_groups_transitive_near_duplicates_without_common_hub(
    spark, configure, settings
):
    configure(settings)
    rng = random.Random(3)
    variants = [prose(1)]
    chain = [prose(2)]
    for n in range(250):
        variants.append(
            apply_random_edits(rng.choice(variants[:40]), rng.randint(0, 5), n)
        )
    for n in range(40):
        chain.append(apply_random_edits(chain[-1], 2, n))
    texts = variants + chain + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts)),
        brute_force_near_dedup(dict(enumerate(texts)), 5, 80),
    )


def test_large_group_compares_small_fraction_of_pairs(spark, monkeypatch):
    pair_counts = []
    verify_pairs = near_dedup._confirmed

    def count_and_verify_pairs(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return verify_pairs(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_verify_pairs)
    texts = [apply_random_edits(prose(1, 200), n % 4, n) for n in range(1500)]
    assert (
        find_near_duplicate_groups(make_documents_df(spark, texts))
        .filter("kept")
        .count()
        == 1
    )
    assert sum(pair_counts) < math.comb(len(texts), 2) / 100


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{n}" for n in range(22)]
    texts = [" ".join(words), " ".join(words[:19]).upper(), " ".join(words[4:])]
    texts += ["É b", "é B", "é b"]
    groups = find_near_duplicate_groups(
        make_documents_df(spark, texts), shingle_words=3, threshold=0.85
    )
    assert_same_rows(
        groups.drop("kept"),
        [(0, 20, 0), (1, 17, 0), (2, 16, 2), (3, 1, 3), (4, 1, 4), (5, 1, 4)],
    )


def test_preserves_columns_with_null_ids_and_duplicate_rows(spark):
    expected = [
        (None, prose(1)),
        (1, prose(1)),
        (1, prose(1)),
        (1, prose(2)),
        (4, None),
        (5, None),
    ]
    docs = make_documents_df(
        spark, [*expected, (2, prose(2) + " more"), (3, prose(1)), (3, prose(1))]
    )
    assert_same_table(
        drop_near_duplicates(with_conflicting_columns(docs)),
        with_conflicting_columns(make_documents_df(spark, expected)),
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_minhash_signature_uses_circular_shifts_of_one_permutation():
    hasher = CirculantMinHash(bands=2, band_rows=3)
    shingles = hash_shingles(prose(1, 900).encode(), 3)
    initial_perm, shifts = permutations(6, hasher.seed)
    circulant_perm = shifts[:, 0]
    positions = initial_perm[shingles % NUM_POSITIONS]
    assert np.bincount(initial_perm).max() == np.bincount(circulant_perm).max() == 1
    expected = [np.roll(circulant_perm, -shift)[positions].min() for shift in range(6)]
    assert hasher.signature(shingles).tolist() == expected


def test_lsh_band_collision_rate_matches_expected_probability():
    hasher = CirculantMinHash.for_similarity(0.8, 1e-6)
    rng = np.random.default_rng(0)
    unions = rng.integers(-(2**63), 2**63 - 1, (300, 100))
    collisions = np.array(
        [hasher.buckets(union[:90]) == hasher.buckets(union[10:]) for union in unions]
    )
    assert collisions.any(axis=1).all()
    assert collisions.mean() == pytest.approx(0.8**hasher.band_rows, abs=0.02)
