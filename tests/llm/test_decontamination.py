"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
)
from tests.rows import frame, values
from tickerloom.llm.decontamination import drop_contaminated, find_contamination

QUESTION = random_text(1, 25)
ANSWER = random_text(2, 10)
BENCHMARK_ITEMS = [
    *(
        (9, QUESTION),
        (9, QUESTION),
        (10, f"{QUESTION} {ANSWER}"),
        (11, "É: two_words!"),
    ),
    *((12, "solo"), (None, "no name"), (13, None), (14, " ?! "), (15, "ha " * 12)),
]


def brute_force_contamination(rows, ngram_size=10):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in BENCHMARK_ITEMS
    ):
        for n in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index[tuple(words[n : n + ngram_size])].add(item_id)
    results = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for n in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[n : n + length])):
                    matched_positions.update(range(n, n + length))
                    matched_item_ids |= item_ids - {None}
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_item_ids))
        )
    return sorted(results, key=repr)


@pytest.fixture(scope="module")
def benchmark(spark):
    return frame(spark, BENCHMARK_ITEMS, "item_id long, text string").selectExpr(
        "*", "1 AS words"
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = f"{QUESTION} {ANSWER}".split()
    texts = [
        rng.choice([" ", ", ", "\n-\n", "\xa0"]).join(
            ["x", *words[n % 30 :][: n % 7 + 8], "y"]
        )
        for n in range(80)
    ]
    texts += [
        QUESTION.upper(),
        "É TWO words",
        "é two words",
        "Solo",
        "solos",
        "No, name",
    ]
    texts += ["ha " * 9, f"{random_text(3, 100_000)} {ANSWER}", "ha " * 20_000]
    return [*enumerate(texts), (80, texts[80]), (None, ANSWER), *make_edge_case_rows()]


@pytest.mark.parametrize("is_large", [False, True])
def test_contamination_matches_brute_force(spark, benchmark, rows, request, is_large):
    if is_large:
        request.getfixturevalue("no_broadcasts")
    result_df = find_contamination(documents(spark, rows), benchmark)
    assert values(
        result_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == brute_force_contamination(rows)
    assert_extra_columns_preserved(result_df)


def test_only_contaminated_documents_are_dropped(spark, benchmark, rows):
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(docs_df, benchmark)
    assert values(clean_df, "doc_id") == [
        (row[0],) for row in brute_force_contamination(rows) if not row[2]
    ]
    assert clean_df.columns == docs_df.columns


def test_ngram_shared_by_many_items_does_not_cause_join_explosion(spark):
    # Joining every occurrence to every item would produce five billion rows.
    items_df = spark.range(50_000).selectExpr(
        "id AS item_id", "repeat('ha ', 10) || id AS text"
    )
    docs_df = documents(
        spark, [(1, "ha " * 100_000 + "7 more"), (2, "ha " * 9 + "7"), (3, "ha")]
    )
    result_df = find_contamination(docs_df, items_df)
    assert values(result_df, "doc_id", "n_hit", "item_ids") == [
        (1, 100_001, list(range(50_000))),
        (2, 10, [7]),
        (3, 0, []),
    ]
    assert values(drop_contaminated(docs_df, items_df), "doc_id") == [(3,)]


def test_clean_text_removes_only_contaminated_spans(spark, benchmark):
    cases = {
        f"  Before, {ANSWER.title()}. After; solo\n": "  Before, After; ",
        QUESTION: "",
        "Clean, all of it. ": "Clean, all of it. ",
        None: None,
    }
    docs_df = documents(spark, enumerate(cases))
    assert (
        dict(values(find_contamination(docs_df, benchmark), "text", "clean_text"))
        == cases
    )
    assert (
        values(find_contamination(docs_df, benchmark.limit(0)), "n_hit") == [(0,)] * 4
    )
