"""Test line deduplication against a brute-force reference that counts every line."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
)
from tests.rows import values
from tickerloom.llm.line_dedup import DuplicateBloomFilter, dedup_lines, might_contain


def brute_force_line_dedup(rows, choose_owner):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 40:
                doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: choose_owner(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= 5
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, owner_by_line.get(normalize(line), doc_id))
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(results, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    boilerplate = random_text(1, 20)
    below_threshold_line = random_text(2, 20)
    shared_lines = [
        boilerplate,
        f" \t{boilerplate.upper()}\r",
        f"\xa0{boilerplate}",
        "😀" * 39,
        "😀" * 40,
        "É" * 40,
        "",
    ]
    texts = [
        "\n".join(
            rng.choices(shared_lines, k=3)
            + [random_text(10 + n, 12)]
            + rng.choices(shared_lines, k=1)
        )
        for n in range(60)
    ]
    texts += ["é" * 40, boilerplate, "\n".join([boilerplate, "short"] * 50_000)]
    texts += [f"{below_threshold_line}\n{below_threshold_line}"] * 4
    doc_rows = list(enumerate(texts, -20))
    return [
        *doc_rows,
        doc_rows[-1],
        doc_rows[3],
        (None, f"{boilerplate}\n{below_threshold_line}"),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("keep", "choose", "filter_bytes"), [("first", min, 1 << 20), ("last", max, 8)]
)
def test_duplicate_lines_are_kept_in_one_document(
    spark, rows, keep, choose, filter_bytes
):
    result_df = dedup_lines(
        documents(spark, rows), keep=keep, max_filter_bytes=filter_bytes
    )
    assert values(
        result_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup(rows, choose)
    assert_extra_columns_preserved(result_df)


def test_duplicates_are_detected_across_partitions_and_filter_slices(
    spark, no_broadcasts
):
    text_expr = (
        "concat(sha2(string(id), 256), '\\n', sha2(string(-1 - id % 29000), 256))"
    )
    docs_df = spark.range(30_000, numPartitions=7).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    changed_df = dedup_lines(docs_df, min_documents=2).filter("n_dropped > 0")
    assert values(changed_df, "doc_id", "n_dropped") == [
        (n, 1) for n in range(29_000, 30_000)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(5).integers(0, 2**64, 40_000, np.uint64)
    left_filter = DuplicateBloomFilter(10_000)
    right_filter = DuplicateBloomFilter(10_000)
    left_filter.add(np.concatenate([hashes[:20_000], hashes[:100]]))
    left_filter.add(hashes[100:200])
    right_filter.add(np.concatenate([hashes[20_000:], hashes[200:300]]))
    left_filter.merge(right_filter.once, right_filter.twice)
    is_candidate = might_contain(left_filter.twice, hashes)
    assert is_candidate[:300].all() and is_candidate[300:].mean() < 0.01
