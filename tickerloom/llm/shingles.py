"""Word shingling and candidate pruning using an upper bound on Jaccard similarity."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from tickerloom.execution import materialize
from tickerloom.llm.batches import hash_strings, mix64, find_run_boundaries, split_words
from tickerloom.operators.joins import prefiltered_join, lookup_join


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of `shingle_size` words.

    Texts are split on ASCII whitespace with A-Z lowercased. A text shorter than `shingle_size`
    words produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    weights = mix64(np.arange(1, shingle_size + 1, dtype=np.uint64)) | 1
    shingle_hashes = mix64(
        sum(weight * np.roll(word_hashes, -i) for i, weight in enumerate(weights))
    )
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_size:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            yield sorted_hashes[find_run_boundaries(sorted_hashes)[:-1]]
        elif end > start:
            yield mix64(
                (word_hashes[start:end] * weights[: end - start]).sum(keepdims=True)
            )
        else:
            yield word_hashes[:0]


def meets_jaccard_threshold(overlap, total_size, percent: int):
    """Check whether two sets have a Jaccard similarity of at least `percent`.

    `overlap` is the intersection size and `total_size` is the sum of both set sizes. Accepts
    scalars, arrays or Spark columns.
    """
    return overlap * (100 + percent) >= total_size * percent


def filter_linkable_members(
    members_df: DataFrame,
    shingles_df: DataFrame,
    group_cols: Sequence[str],
    percent: int,
) -> DataFrame:
    """Keep members that could match a member of the same group in a different component.

    A set's overlap with any such match is bounded by the number of its shingles that occur in other
    components. For the smaller set of a pair, this bound must meet the threshold against its own
    size; for the larger, against the smallest qualifying size in the group. The filter has no false
    negatives, and prunes pages that only share a template in linear time, without pairwise
    comparisons.

    Args:
        members_df: Rows with `group_cols`, `doc_id`, `component` and any additional columns.
        shingles_df: Each member's `doc_id`, `size` and `shingles`.
    """
    components_df = members_df.select("doc_id", "component").distinct()
    postings_df = prefiltered_join(
        shingles_df.select("doc_id", "size", "shingles"), components_df, "doc_id"
    ).select("doc_id", "component", "size", explode("shingles").alias("shingle"))
    shingle_flags_df = postings_df.groupBy("shingle").agg(
        expr("min(component) < max(component) AS crosses")
    )
    cross_component_df = lookup_join(
        postings_df,
        materialize(shingle_flags_df.filter("crosses")),
        "shingle",
        "left_semi",
    )
    overlaps_df = cross_component_df.groupBy("doc_id", "size").agg(
        count("*").alias("shared")
    )

    max_overlap, size = col("shared"), col("size")
    candidates_df = materialize(
        members_df.join(
            overlaps_df.filter(100 * max_overlap >= percent * size), "doc_id"
        )
    )
    smaller_sets_df = candidates_df.filter(
        meets_jaccard_threshold(max_overlap, 2 * size, percent)
    )
    min_sizes_df = smaller_sets_df.groupBy(*group_cols).agg(
        F.min("size").alias("least")
    )
    linkable_df = lookup_join(candidates_df, min_sizes_df, group_cols).filter(
        meets_jaccard_threshold(max_overlap, size + col("least"), percent)
    )
    return linkable_df.select(members_df.columns)
