"""Select documents similar to a target corpus using importance resampling (Xie et al., 2023).

Word n-grams are hashed into a fixed number of buckets. Each bucket has a log-likelihood ratio of
target to source corpus, so one small array scores every document during the scan. Adding Gumbel
noise and taking the top scores gives a weighted sample without replacement. Log ratios and scores
are fixed-point integers scaled by 1000, so the sample is reproducible on any cluster.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    conv,
    floor,
    left,
    lit,
    ln,
    sha2,
)

from tickerloom.execution import run_in_parallel, materialize
from tickerloom.llm.batches import (
    Words,
    limit_batch_bytes,
    hash_strings,
    offsets_to_segment_ids,
    split_words,
)
from tickerloom.llm.corpus import (
    FEATURE_BATCH_BYTES,
    text_or_empty,
    select_texts,
    with_text_results,
)
from tickerloom.llm.ranking import with_ranks
from tickerloom.operators.joins import prefiltered_join
from tickerloom.session import configure

_FIXED_POINT_SCALE = 1000
# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    n if n > 127 or chr(n).isalnum() else ord(" ") for n in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """N-gram features of up to `max_words` words, hashed into `buckets` by CRC-32 of their UTF-8."""

    max_words: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.buckets <= 1 << 22:
            raise ValueError(
                "A feature has at least one word, and there are 1 to 2 ** 22 buckets"
            )

    def of(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and bucket ids of all features, once per n-gram length."""
        text_indices = offsets_to_segment_ids(words.offsets)
        yield text_indices, self._buckets(words.vocabulary)[words.codes]
        for length in range(2, self.max_words + 1):
            starts = np.flatnonzero(
                text_indices[length - 1 :] == text_indices[: 1 - length]
            )
            parts = (
                words.vocabulary.take(words.codes[starts + i]) for i in range(length)
            )
            yield text_indices[starts], self._buckets(
                pc.binary_join_element_wise(*parts, " ")
            )

    def _buckets(self, features: pa.Array) -> np.ndarray:
        return (hash_strings(features, zlib.crc32) % self.buckets).astype(np.int32)


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
    features: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_features`, `weight`, `score` and `rank` (null if not sampled).

    Samples the top `percent` by score (count rounded down) of the documents with at least
    `min_words` words. The score is the weight plus noise derived from `seed` and `doc_id`. Ties are
    broken by ascending id. `target` only needs a `text` column. Frequencies are computed over all
    words in all texts.

    Null or empty texts have no features and weight 0. Duplicate rows are counted and ranked
    separately. Rows with a null `doc_id` are counted and weighted, but have a null score and are
    never sampled. An empty target is treated as a uniform distribution over buckets. Empty input
    returns an empty result. Peak memory for a long text is up to about 15 times its size.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The percentage to draw is 0 to 100")
    texts_df = select_texts(documents)
    weighted_df = with_weights(
        texts_df, fit_log_ratios(texts_df, target, features), features
    ).drop("text")
    scored_df = materialize(
        weighted_df.withColumn("score", col("weight") + _gumbel_noise(seed))
    )

    is_eligible = (col("n_words") >= min_words) & col("score").isNotNull()
    candidates_df = scored_df.filter(is_eligible)
    order_by = [bitwise_not("score"), col("doc_id")]
    ranked_df = with_ranks(
        candidates_df, order_by, limit=candidates_df.count() * percent // 100
    )
    result_df = ranked_df.unionByName(
        scored_df.filter(~is_eligible), allowMissingColumns=True
    )
    return result_df.select("doc_id", "n_features", "weight", "score", "rank")


def select_sampled_documents(documents: DataFrame, ranks_df: DataFrame) -> DataFrame:
    """Return the original rows of documents with a non-null rank in the output of `resample`."""
    sampled_ids_df = ranks_df.dropna(subset="rank").select("doc_id").distinct()
    return prefiltered_join(documents, sampled_ids_df, "doc_id").select(
        documents.columns
    )


def fit_log_ratios(
    documents: DataFrame, target: DataFrame, features: HashedNgrams
) -> np.ndarray:
    """Compute each bucket's fixed-point log ratio, with add-one smoothing of both corpora."""
    source_counts, target_counts = run_in_parallel(
        documents.sparkSession,
        lambda: _count_bucket_frequencies(documents, features) + 1,
        lambda: _count_bucket_frequencies(target, features) + 1,
    )
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    return np.floor(_FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)


def with_weights(
    documents: DataFrame, log_ratios: np.ndarray, features: HashedNgrams
) -> DataFrame:
    """Add `n_words`, `n_features` and `weight` (floored mean log ratio) without a shuffle."""
    log_ratios_bc = documents.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(texts: pa.Array) -> list[pa.Array]:
        words = _words(texts)
        counts, totals = np.zeros((2, len(texts)), np.int64)
        for text_indices, buckets in features.of(words):
            counts += np.bincount(text_indices, minlength=len(texts))
            np.add.at(totals, text_indices, log_ratios_bc.value[buckets])
        columns = np.diff(words.offsets), counts, totals // np.maximum(counts, 1)
        return list(map(pa.array, columns))

    return with_text_results(
        documents, compute_weights, n_words="long", n_features="long", weight="long"
    )


def _count_bucket_frequencies(corpus: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count features per bucket. Each task pre-aggregates to at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(features.buckets, np.int64)
        for batch in limit_batch_bytes(batches, max_bytes=FEATURE_BATCH_BYTES):
            for _, buckets in features.of(_words(batch["text"])):
                partial_counts += np.bincount(buckets, minlength=len(partial_counts))
        yield pa.record_batch(
            {
                "bucket": np.flatnonzero(partial_counts),
                "uses": partial_counts[partial_counts > 0],
            }
        )

    configure(corpus.sparkSession)
    partial_counts_df = corpus.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket long, uses long"
    )
    buckets, totals = partial_counts_df.groupBy("bucket").sum("uses").toArrow().columns
    counts = np.zeros(features.buckets, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts


def _words(texts: pa.Array) -> Words:
    """Tokenize texts into runs of alphanumeric or non-ASCII characters, lowercasing A-Z."""
    *layout_buffers, data_buffer = texts.buffers()
    normalized_buffers = [
        *layout_buffers,
        pa.py_buffer(bytes(data_buffer or b"").translate(_NORMALIZATION_TABLE)),
    ]
    return split_words(
        pa.Array.from_buffers(
            texts.type, len(texts), normalized_buffers, offset=texts.offset
        )
    )


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(left(digest, lit(8)), 16, 10).cast("double") + 0.5) / (1 << 32)
    return floor(-_FIXED_POINT_SCALE * ln(-ln(uniform)))
