"""Test importance resampling against a reference implementation and ranking against a full sort."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
)
from tests.plans import get_query_plan, find_column_shuffles
from tests.rows import frame, values
from tickerloom.llm.ranking import assign_segments, with_ranks
from tickerloom.llm.resampling import HashedNgrams, select_sampled_documents, resample

TARGET = [*((n, random_text(n, 80, "abc")) for n in range(8)), (8, None), (9, "")]
ROWS = [
    *(
        (n - 50, random_text(100 + n, n % 45, "abc" if n % 7 == 0 else "uvwxyz"))
        for n in range(300)
    ),
    (400, random_text(1, 300_000)),
    (401, "AB,ab\x00É é\xa0x_y 12.5\x7f" * 5),
    *[(402, random_text(2, 30, "abc"))] * 2,
    (None, random_text(3, 30, "abc")),
    *make_edge_case_rows(),
]


def brute_force_resample(rows, target, percent, seed, max_words=1, buckets=10_000):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        lengths = range(1, max_words + 1)
        ngrams = (words[i : i + n] for n in lengths for i in range(len(words) - n + 1))
        return [zlib.crc32(b" ".join(ngram)) % buckets for ngram in ngrams]

    source_freq, target_freq = (
        Counter(b for _, text in docs for b in hash_ngrams(text))
        for docs in (rows, target)
    )
    source_total = source_freq.total() + buckets
    target_total = target_freq.total() + buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_freq[b] + 1)
                * source_total
                / ((source_freq[b] + 1) * target_total)
            )
        )
        for b in source_freq
    }
    results, candidates = [], []
    for doc_id, text in rows:
        features = hash_ngrams(text)
        weight = sum(map(log_ratios.get, features)) // max(len(features), 1)
        doc_hash = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((doc_hash + 0.5) / 2**32))
        )
        results.append(
            [doc_id, len(features), weight, None if doc_id is None else score, None]
        )
        if doc_id is not None and len(tokenize(text)) >= 20:
            candidates.append(results[-1])
    candidates.sort(key=lambda result: (-result[3], result[0]))
    for rank, result in enumerate(candidates[: percent * len(candidates) // 100], 1):
        result[4] = rank
    return sorted(map(tuple, results), key=repr)


@pytest.mark.parametrize(
    ("target", "percent", "shape"),
    [
        (TARGET, 10, (1, 10_000)),
        (TARGET, 100, (3, 97)),
        ([], 37, (2, 500)),
        (TARGET, 0, (1, 1)),
    ],
)
def test_resample_matches_reference(spark, target, percent, shape):
    input_dfs = documents(spark, ROWS), documents(spark, target)
    result_df = resample(*input_dfs, percent, seed=5, features=HashedNgrams(*shape))
    assert values(result_df) == brute_force_resample(ROWS, target, percent, 5, *shape)


def test_sampled_documents_resemble_target_and_preserve_columns(spark):
    docs_df = documents(spark, ROWS[:300])
    sampled_df = select_sampled_documents(
        docs_df, resample(docs_df, documents(spark, TARGET * 200))
    )
    texts = [text for (text,) in values(sampled_df, "text")]
    # One in seven texts uses the target's alphabet, and selection is a weighted random sample.
    assert len(texts) == 16 and sum("a" in text for text in texts) > len(texts) / 2
    assert_extra_columns_preserved(sampled_df)


def test_resample_avoids_text_shuffles_and_single_partition_stages(
    spark, written_plans
):
    docs_df = frame(spark, ROWS[:300], "doc_id long, text string")
    final_plan = get_query_plan(
        resample(docs_df, docs_df.filter("doc_id < 0"), percent=80)
    )
    plans = "\n".join([*written_plans, final_plan])
    assert not find_column_shuffles("text", plans)
    assert not re.search("SinglePartition|rangepartitioning|Window", plans)


@pytest.mark.parametrize(
    ("limit", "max_samples"), [(None, 10**5), (None, 300), (777, 10**5)]
)
def test_ranks_match_global_sort(spark, limit, max_samples):
    rng = random.Random(4)
    boundary_keys = [-(2**63), -256, -1, 0, 256, 2**63 - 1]
    pairs = [
        (rng.choice(boundary_keys), n * 256)
        for n in rng.sample(range(-2000, 2000), 3000)
    ]
    df = frame(spark, pairs, "key long, segment long").repartition(5)
    ranked_df = with_ranks(df, [col("key"), col("segment")], limit, 40, max_samples)
    expected = [
        (*p, n if n <= (limit or n) else None) for n, p in enumerate(sorted(pairs), 1)
    ]
    assert sorted(values(ranked_df)) == expected


@pytest.mark.parametrize("key", ["0", "id", "if(id % 3 = 0, 5, xxhash64(id))"])
def test_segment_sizes_are_bounded_regardless_of_key_skew(spark, key):
    keyed_df = spark.range(0, 20_000, 1, 7).selectExpr(
        f"unhex(lpad(hex({key}), 16, '0')) AS key"
    )
    sizes = Counter(values(assign_segments(keyed_df, 500, 10**5), "segment")).values()
    assert sum(sizes) == 20_000 and max(sizes) <= 1000
