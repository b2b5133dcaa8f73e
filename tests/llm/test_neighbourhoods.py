"""Test that hot keys and frequent duplicates never skew block-key buckets, for any row layout."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.llm.all_pairs import brute_force_groups
from tests.llm.corpora import documents, random_text
from tests.rows import values
from tickerloom.llm.corpus import select_texts
from tickerloom.llm.near_duplicates import near_duplicate_groups
from tickerloom.llm.neighbourhoods import partition_keys, estimate_skew, profile_sets
from tickerloom.llm.parity_sketches import Similarity

HOT_HOLDERS, BUCKETS = 80, 16
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def lonely_rows(spark):
    """Force single-row Arrow batches, as happens with very long documents."""
    original_batch_size = spark.conf.get(ARROW_BATCH_SIZE_KEY)
    spark.conf.set(ARROW_BATCH_SIZE_KEY, 1)
    yield
    spark.conf.set(ARROW_BATCH_SIZE_KEY, original_batch_size)


def collect_hot_spots_and_postings(spark, rows):
    """Return the estimated hot spots and the shuffled postings as (bucket, key, tag) tuples."""
    texts_df = select_texts(documents(spark, rows))
    profiles_df = profile_sets(texts_df, Similarity(), HOT_HOLDERS)
    representatives_df = profiles_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    hot_spots = estimate_skew(profiles_df, representatives_df, HOT_HOLDERS)
    bucket_rows = partition_keys(
        texts_df, Similarity(), BUCKETS, spark.sparkContext.broadcast(hot_spots)
    ).collect()
    return hot_spots, [
        (bucket, *posting)
        for bucket, *buffers in bucket_rows
        for posting in zip(
            *(np.frombuffer(buffer, np.int64).tolist() for buffer in buffers),
            strict=True,
        )
    ]


def test_hot_key_is_spread_across_buckets_with_single_row_batches(spark, lonely_rows):
    hot_spots, postings = collect_hot_spots_and_postings(
        spark,
        [(n, f"{random_text(1, 60)} {random_text(10 + n, 30)}") for n in range(1000)],
    )
    tags_by_key = defaultdict(set)
    for _, key, tag in postings:
        tags_by_key[key].add(tag)
    assert max(map(len, tags_by_key.values())) > 5 * HOT_HOLDERS
    assert max(Counter(posting[:2] for posting in postings).values()) < 2 * HOT_HOLDERS
    assert all(
        row["label"] == min(tags_by_key[row["key"]])
        for row in hot_spots.keys.to_pylist()
    )


def test_heavily_duplicated_text_is_shuffled_once(spark, lonely_rows):
    duplicate_rows = [
        (n, random_text(1, 90).upper() if n % 2 else random_text(1, 90))
        for n in range(5, 300)
    ]
    hot_spots, postings = collect_hot_spots_and_postings(spark, duplicate_rows)
    assert list(hot_spots.representatives.values()) == [5] and not len(hot_spots.keys)
    assert postings and sorted(postings) == sorted(
        collect_hot_spots_and_postings(spark, duplicate_rows[:1])[1]
    )


def test_groups_match_brute_force_with_hot_keys_and_exact_duplicates(spark):
    text = random_text(1, 90)
    variants = (f"{text} {random_text(10 + n, n % 45)}" for n in range(250))
    rows = list(
        enumerate(
            [*variants, *[text] * 100, *[random_text(2, 50)] * 100, random_text(2, 55)]
        )
    )
    groups_df = near_duplicate_groups(documents(spark, rows), hot_holders=HOT_HOLDERS)
    assert values(groups_df) == brute_force_groups(rows)
