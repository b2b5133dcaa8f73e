"""Brute-force all-pairs reference for near-duplicate detection, plus synthetic edge cases."""

import random
from itertools import combinations

from tests.llm.corpora import make_edge_case_rows, random_text


def find_similar_pairs(rows, shingle_size=5, threshold_percent=75):
    """Return shingle sets by document ID and similar pairs with intersection and union sizes."""
    shingle_sets, pairs = {}, []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        offsets = range(max(len(words) - shingle_size + 1, 1)) if words else []
        shingle_sets[doc_id] = {tuple(words[n : n + shingle_size]) for n in offsets}
    for a, b in combinations(
        sorted(n for n in shingle_sets if n is not None and shingle_sets[n]), 2
    ):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        if 100 * intersection_size >= threshold_percent * union_size:
            pairs.append((a, b, intersection_size, union_size))
    return shingle_sets, pairs


def brute_force_groups(rows, shingle_size=5, threshold_percent=75):
    shingle_sets, pairs = find_similar_pairs(rows, shingle_size, threshold_percent)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, *_ in pairs:
        merged_group = groups[a] | groups[b]
        groups |= dict.fromkeys(merged_group, merged_group)
    return sorted(
        ((n, len(shingle_sets[n]), min(groups[n])) for n, _ in rows), key=repr
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


def make_near_duplicate_rows():
    rng = random.Random(3)
    long_text = random_text(1, 60_000)
    boilerplate = random_text(2, 60)
    source_words = random_text(3, 600).split()
    texts = [
        # Variants of one document, many of them close to the similarity threshold.
        *(
            apply_random_edits(random_text(4, 150), rng.randrange(8), rng)
            for _ in range(150)
        ),
        # Sliding windows that match transitively, although the first and last do not overlap.
        *(" ".join(source_words[n : n + 74]) for n in range(0, 200, 10)),
        # Pairs at and just below 75% similarity that span band boundaries.
        *(
            random_text(n, 4 + size)
            for n in (1, 4, 16, 17, 64)
            for size in (3 * n, 4 * n)
        ),
        *(
            random_text(100 + n, 4 + size)
            for n in (1, 4, 16, 17, 64)
            for size in (3 * n, 4 * n + 1)
        ),
        *(f"{boilerplate}\n{random_text(200 + n, n)}" for n in range(60)),
        *[random_text(5, 30)] * 100,
        *(
            long_text,
            apply_random_edits(long_text, 1200, rng),
            apply_random_edits(long_text, 2500, rng),
        ),
        *(
            "Few  WORDS\n",
            "few\twords",
            "few words more",
            "É a",
            "é a",
            "a\xa0b",
            "a b",
            "a " * 9,
        ),
    ]
    return [
        *zip(rng.sample(range(-200, 2000), len(texts)), texts, strict=True),
        *make_edge_case_rows(),
    ]
