"""Test the parity-sketch similarity join against a brute-force all-pairs reference."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.all_pairs import (
    find_similar_pairs,
    brute_force_groups,
    make_near_duplicate_rows,
)
from tests.llm.corpora import assert_extra_columns_preserved, documents, random_text
from tests.rows import values
from tickerloom.llm import near_duplicates
from tickerloom.llm.near_duplicates import (
    count_links,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from tickerloom.llm.parity_sketches import Similarity, bit_sketch


@pytest.fixture(scope="module")
def rows():
    return make_near_duplicate_rows()


def test_groups_match_brute_force(spark, rows):
    assert values(near_duplicate_groups(documents(spark, rows))) == brute_force_groups(
        rows
    )


def test_tiles_rounds_and_hot_keys_do_not_change_groups(spark, rows, no_broadcasts):
    groups_df = near_duplicate_groups(
        documents(spark, rows),
        Similarity(3, 85),
        tile_size=9,
        partners_per_round=1,
        hot_holders=5,
    )
    assert values(groups_df) == brute_force_groups(rows, 3, 85)


@pytest.mark.parametrize("tile_size", [500, 9])
def test_jaccard_join_pairs_and_counts_match_brute_force(spark, rows, tile_size):
    shingle_sets, pairs = find_similar_pairs(rows)
    canonical_ids = {
        b: a
        for a, b, intersection_size, union_size in reversed(pairs)
        if intersection_size == union_size
    }
    canonical_pairs = [
        pair for pair in pairs if canonical_ids.keys().isdisjoint(pair[:2])
    ]
    match_counts = Counter(n for pair in pairs for n in pair[:2])

    join_result = jaccard_join(documents(spark, rows), tile_size=tile_size)
    assert sorted(values(join_result.links)) == canonical_pairs
    assert values(count_links(join_result)) == sorted(
        (
            (n, len(shingle_sets[n]), canonical_ids.get(n, n), match_counts[n])
            for n, _ in rows
        ),
        key=repr,
    )


def test_templated_pages_are_pruned_before_pairwise_comparison(spark, monkeypatch):
    tile_inputs = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: tile_inputs.append(args[0]) or original_tiles(*args),
    )
    suffix_lengths = [*[80] * 1500, *range(0, 60, 3)]
    pages = [
        (n, f"{random_text(1, 120)} {random_text(10 + n, num_words)}")
        for n, num_words in enumerate(suffix_lengths)
    ]
    group_rows = values(near_duplicate_groups(documents(spark, pages)))
    assert sorted(group_rows)[1490:] == sorted(brute_force_groups(pages[1490:]))
    assert all(
        doc_id == component for doc_id, _, component in group_rows if doc_id < 1500
    )
    assert max(values(tile_inputs[0].groupBy("band", "centre").count(), "count")) <= (
        220,
    )


def test_jaccard_join_returns_no_rows_for_empty_input(spark):
    join_result = jaccard_join(documents(spark, []))
    assert join_result.links.isEmpty() and count_links(join_result).isEmpty()


def test_keeps_lowest_id_in_each_group(spark):
    text = random_text(6, 80)
    input_rows = [
        (3, text),
        (2, f"{text} more"),
        (4, text.upper()),
        (5, None),
        (6, None),
        (None, text),
    ]
    deduped_df = drop_near_duplicates(documents(spark, input_rows))
    assert values(deduped_df, "doc_id") == [(2,), (5,), (6,), (None,)]
    assert_extra_columns_preserved(deduped_df)


@pytest.mark.parametrize("percent", [50, 75, 100])
@pytest.mark.parametrize("bits", [64, 59, 40])
def test_similar_sets_pass_prefix_and_sketch_filters(percent, bits):
    # Short hashes cluster in a few blocks, a skew that is rare with real hashes.
    similarity = Similarity(percent=percent)
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 140), 255, 256, 1000]:
        hashes = rng.integers(0, 2**bits, union_size, np.uint64)
        symmetric_diff_size = union_size * (100 - percent) // 100
        num_only_in_b = int(rng.integers(0, symmetric_diff_size + 1))
        a, b = np.sort(hashes[num_only_in_b:]), np.sort(
            hashes[: union_size - symmetric_diff_size + num_only_in_b]
        )
        band = max(len(a), len(b)).bit_length()
        assert all(band in similarity.bands(len(side)) for side in (a, b))
        prefixes = (
            np.sort(similarity.block_keys(s, band))[
                : similarity.max_difference(len(s), band) + 1
            ]
            for s in (a, b)
        )
        assert len(np.intersect1d(*prefixes)) > 0
        differing_bits = (bit_sketch(a, band) ^ bit_sketch(b, band)).view(np.uint64)
        assert np.bitwise_count(differing_bits).sum() <= symmetric_diff_size
