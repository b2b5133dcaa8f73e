"""Test SuperMinHash against its definition and its groups against a brute-force reference."""

import random

import numpy as np
import pytest

from tests.llm.all_pairs import (
    brute_force_groups,
    apply_random_edits,
    make_near_duplicate_rows,
)
from tests.llm.corpora import documents, random_text
from tests.rows import values
from tickerloom.llm import minhash_dedup, superminhash
from tickerloom.llm.minhash_dedup import UnionFind, minhash_groups
from tickerloom.llm.superminhash import (
    NUM_SLOTS,
    LshBanding,
    offers,
    compute_signatures,
)


def expected(rows, shingle_size, threshold_percent):
    return [
        (*row, row[0] == row[2])
        for row in brute_force_groups(rows, shingle_size, threshold_percent)
    ]


def random_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def make_signature_pairs_at_80_percent(union_size, num_pairs):
    """Return signatures for pairs of a set and a subset containing 80% of its elements."""
    supersets = [random_hashes(seed, union_size) for seed in range(num_pairs)]
    return compute_signatures(supersets), compute_signatures(
        [superset[union_size // 5 :] for superset in supersets]
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    source_words = random_text(7, 200).split()
    texts = [
        # Pairs at and just below 80% similarity.
        *(
            random_text(300 + n, 3 + size)
            for n in (1, 7, 60)
            for size in (4 * n, 5 * n)
        ),
        *(
            random_text(400 + n, 3 + size)
            for n in (1, 7, 60)
            for size in (4 * n, 5 * n + 1)
        ),
        # Excerpts of one text that match their neighbours, with no excerpt matching all the others.
        *(
            " ".join(source_words[rng.randrange(60) : -rng.randint(1, 60)])
            for _ in range(40)
        ),
        *(
            apply_random_edits(random_text(8, rng.randint(120, 200)), n % 6, rng)
            for n in range(60)
        ),
    ]
    return [*make_near_duplicate_rows(), *enumerate(texts, 3000)]


def test_groups_match_brute_force(spark, rows):
    assert values(
        minhash_groups(documents(spark, rows), 4, LshBanding(80))
    ) == expected(rows, 4, 80)


def test_small_tiles_and_shuffle_joins_do_not_change_groups(spark, rows, no_broadcasts):
    assert values(minhash_groups(documents(spark, rows), tile_size=7)) == expected(
        rows, 5, 75
    )


def test_templated_pages_are_not_compared_pairwise(spark, monkeypatch):
    row_counts = []
    original_forests = minhash_dedup._forests

    def spy_forests(assignments_df, banding):
        row_counts.append(assignments_df.count())
        return original_forests(assignments_df, banding)

    monkeypatch.setattr(minhash_dedup, "_forests", spy_forests)
    pages = [
        (n, f"{random_text(1, 140)} {random_text(10 + n, 60)}") for n in range(2000)
    ]
    assert (
        minhash_groups(documents(spark, pages), tile_size=50).filter("kept").count()
        == 2000
    )
    assert 0 < sum(row_counts) < 1.1 * len(pages)


@pytest.mark.parametrize("size", [0, 1, 2, 40, 5000])
def test_early_termination_does_not_change_signature(size):
    elements = random_hashes(size, size)
    expected_signature = [2**64 - 1] * NUM_SLOTS
    slots_by_step = []
    for step in range(NUM_SLOTS):
        slots, candidate_values = offers(elements, step)
        slots_by_step.append(slots)
        assert (candidate_values >> 56 == step).all()
        for slot, value in zip(slots.tolist(), candidate_values.tolist(), strict=True):
            expected_signature[slot] = min(expected_signature[slot], value)
    assert (np.sort(slots_by_step, 0) == np.arange(NUM_SLOTS)[:, None]).all()
    assert (
        compute_signatures([random_hashes(9, 3), elements, random_hashes(8, 900)])[
            1
        ].tolist()
        == expected_signature
    )


def test_large_set_signature_is_computed_in_one_step(monkeypatch):
    calls = []
    monkeypatch.setattr(
        superminhash, "offers", lambda *args: calls.append(1) or offers(*args)
    )
    compute_signatures([random_hashes(1, 20_000)])
    assert len(calls) == 1


def test_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    estimates = np.equal(*make_signature_pairs_at_80_percent(100, 3000)).mean(1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.002)
    assert estimates.var() < 0.7 * (0.8 * 0.2 / NUM_SLOTS)


@pytest.mark.parametrize("union", [5, 50, 2000])
def test_pairs_at_threshold_share_a_band_and_meet_min_equal_slots(union):
    banding, (a, b) = LshBanding(80), make_signature_pairs_at_80_percent(union, 2000)
    assert (banding.band_keys(a) == banding.band_keys(b)).any(1).all()
    assert (a == b).sum(1).min() >= banding.min_equal_slots


def test_band_size_is_derived_from_allowed_false_negative_rate():
    assert [
        LshBanding(80, miss_rate).slots_per_band for miss_rate in (1e-8, 1e-5, 1e-2)
    ] == [5, 6, 8]
    assert (LshBanding(100).slots_per_band, LshBanding(100).min_equal_slots) == (
        NUM_SLOTS,
        NUM_SLOTS,
    )
    with pytest.raises(ValueError, match="so few misses"):
        LshBanding(1)


def test_union_find_initializes_components_from_labels():
    union_find = UnionFind(np.array([7, 3, 7, 5, 9, 2]))
    union_find.unite(np.array([3, 4]))
    union_find.unite(np.array([4, 2]))
    assert union_find.find(np.arange(6)).tolist() == [0, 1, 0, 0, 0, 5]
