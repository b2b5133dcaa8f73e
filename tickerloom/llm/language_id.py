"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are
interleaved, so each slot is a bitmask of languages. A bitwise AND of an n-gram's slots gives all
matching languages in a single lookup.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    broadcast,
    col,
    desc,
    expr,
    get,
    lit,
)

from tickerloom.execution import materialize
from tickerloom.llm.batches import (
    Words,
    limit_batch_bytes,
    to_code_points,
    map_characters,
    mix64,
    offsets_to_segment_ids,
    split_words,
)
from tickerloom.llm.corpus import (
    FEATURE_BATCH_BYTES,
    hash_to_unit_interval,
    with_text_results,
)

UNDETERMINED = "und"

_LONGEST_NGRAM = 5
_CHARACTERS_PER_CHUNK = 1 << 20
_NUM_HASHES = 3
_SLOTS_PER_NGRAM = 16
_MAX_LANGUAGES = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageFilters:
    """Trained per-language Bloom filters.

    Attributes:
        languages: Language names, in descending order of training document count.
        masks: One row of bytes per slot, with one bit per language.
        false_positive_rates: The false-positive rate of each language's filter.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray


def learn_languages(
    labelled_df: DataFrame,
    documents_per_language: int = 20_000,
    min_relative_freq: float = 0.25,
    max_filter_bytes: int = 64 << 20,
) -> LanguageFilters:
    """Build language filters from a DataFrame with `doc_id`, `text` and `lang`.

    Rows with a null `text` or `lang` are ignored. If none remain, the result has no languages.

    Args:
        documents_per_language: Languages with more documents are downsampled to about this many.
        min_relative_freq: Minimum frequency for an n-gram to enter a language's filter, relative to
            its highest frequency in any language. Filters out quotations and mislabelled texts.
        max_filter_bytes: Size limit for the broadcast filters. No n-grams are dropped to meet it;
            smaller filters have higher false-positive rates, which the scores correct for.
    """
    df = labelled_df.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    counts_df = df.groupBy("lang").count().orderBy(desc("count"), "lang")
    doc_counts = dict(counts_df.take(_MAX_LANGUAGES + 1))
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} values, so it is no language code"
        )
    if not doc_counts:
        return LanguageFilters((), np.zeros((64, 1), np.uint8), np.zeros(0))
    sample_rates = lit(
        [documents_per_language / count for count in doc_counts.values()]
    )
    language_index = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast(
        "int"
    )
    sample = df.withColumn("language", language_index)
    sample = sample.filter(
        hash_to_unit_interval("doc_id") < get(sample_rates, "language")
    )
    ngrams = _select_frequent_ngrams(
        sample.select("language", "text"), min_relative_freq
    )

    max_ngrams = ngrams.groupBy("language").count().agg(F.max("count")).first()[0] or 1
    mask_bytes = (len(doc_counts) + 7) // 8
    num_slots = (
        max(min(max_ngrams * _SLOTS_PER_NGRAM, max_filter_bytes // mask_bytes) // 64, 1)
        * 64
    )
    masks = np.zeros((num_slots, mask_bytes), np.uint8)
    fill_ratios = np.zeros(len(doc_counts))
    for language, bitset in enumerate(
        _build_filter_bitsets(ngrams, len(doc_counts), num_slots)
    ):
        bits = np.unpackbits(bitset.view(np.uint8), bitorder="little")
        masks[:, language // 8] |= bits << language % 8
        fill_ratios[language] = bits.mean()
    return LanguageFilters(tuple(doc_counts), masks, fill_ratios**_NUM_HASHES)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score` based only on each row's `text`, without a shuffle.

    The score, from 0 to 1, is the fraction of the text's n-grams that match the language's filter,
    corrected for its false-positive rate. Ties go to the language with more training documents.
    Texts that are null or have no letters get `und` with score 0, as do all texts if no languages
    were trained. All rows are returned, including duplicates; empty input gives an empty result.
    Long texts are scored in chunks without truncation, using up to about 30x their size in memory.
    """
    masks_bc = documents.sparkSession.sparkContext.broadcast(filters.masks)
    labels = (*filters.languages, UNDETERMINED)
    fp_rates = filters.false_positive_rates

    def predict(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        word_to_text = offsets_to_segment_ids(words.offsets)
        *hits_by_language, totals = sum(
            _count_ngram_matches(
                words, word_to_text, *chunk, masks_bc.value, len(fp_rates)
            )
            for chunk in _iter_ngram_hashes(words.vocabulary)
        )
        predictions = np.full(len(texts), len(fp_rates))
        best_scores = np.full(len(texts), -1.0)
        for language, (hits, fp_rate) in enumerate(
            zip(hits_by_language, fp_rates, strict=True)
        ):
            scores = np.clip(
                (hits / np.maximum(totals, 1) - fp_rate) / max(1 - fp_rate, 1e-9), 0, 1
            )
            is_better = (scores > best_scores) & (totals > 0)
            predictions[is_better], best_scores[is_better] = language, scores[is_better]
        return [
            pa.array(labels).take(predictions),
            pa.array(np.maximum(best_scores, 0)),
        ]

    return with_text_results(documents, predict, lang_pred="string", score="double")


def _count_ngram_matches(
    words: Words,
    word_to_text: np.ndarray,
    ngrams: np.ndarray,
    ngram_to_word: np.ndarray,
    masks: np.ndarray,
    num_languages: int,
) -> np.ndarray:
    """Count n-gram matches by language (rows) and text (columns). The last row counts all n-grams."""
    first = ngram_to_word.min(initial=len(words.vocabulary))
    last = ngram_to_word.max(initial=0)
    in_chunk = (words.codes >= first) & (words.codes <= last)
    text_ids = word_to_text[in_chunk]
    codes = words.codes[in_chunk] - first

    def count_per_text(word_ids: np.ndarray) -> np.ndarray:
        counts_per_word = np.bincount(
            word_ids - first, minlength=max(last - first, 0) + 1
        )
        return np.bincount(text_ids, counts_per_word[codes], len(words.offsets) - 1)

    hit_masks = np.bitwise_and.reduce(
        [masks.take(slots, 0) for slots in _bloom_slots(ngrams, len(masks))]
    )
    matches = (
        ngram_to_word[hit_masks[:, i // 8] & (1 << i % 8) > 0]
        for i in range(num_languages)
    )
    return np.array([*map(count_per_text, matches), count_per_text(ngram_to_word)])


def _iter_ngram_hashes(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their word indices, one chunk of characters at a time.

    An n-gram is two or more characters from a lowercased, space-padded run of letters. Each belongs
    to the chunk it starts in, so none are lost when a word spans multiple chunks.
    """
    code_points = to_code_points(words)
    word_offset = 0
    for chunk_start in range(0, len(code_points), _CHARACTERS_PER_CHUNK):
        chunk = code_points[
            chunk_start : chunk_start + _CHARACTERS_PER_CHUNK + _LONGEST_NGRAM - 1
        ]
        word_ids = (
            np.cumsum(chunk[:_CHARACTERS_PER_CHUNK] == _SPACE, dtype=np.int32)
            + word_offset
            - 1
        )
        normalized = map_characters(
            chunk, lambda c: ord(c.lower()[0]) if c.isalpha() else _SPACE
        )
        is_letter = normalized != _SPACE
        rolling_hashes, ngram_hashes, starts = normalized, [], []
        is_valid = is_letter[:-1] | is_letter[1:]
        for length in range(2, _LONGEST_NGRAM + 1):
            rolling_hashes = (
                rolling_hashes[:-1] * _HASH_MULTIPLIER + normalized[length - 1 :]
            )
            starts.append(np.flatnonzero(is_valid[:_CHARACTERS_PER_CHUNK]))
            ngram_hashes.append(mix64(rolling_hashes[starts[-1]]))
            is_valid = is_valid[:-1] & is_letter[length - 1 : -1]
        yield np.concatenate(ngram_hashes), np.concatenate(
            [word_ids[idx] for idx in starts]
        )
        word_offset = word_ids[-1] + 1


def _bloom_slots(ngrams: np.ndarray, num_slots: int) -> Iterator[np.ndarray]:
    low = ngrams.astype(np.uint32)
    high = (ngrams >> 32).astype(np.uint32)
    return ((low + i * high) % num_slots for i in range(_NUM_HASHES))


def _select_frequent_ngrams(sample: DataFrame, min_relative_freq: float) -> DataFrame:
    """Return the (`language`, `ngram`) pairs frequent enough to add to the filters."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, max_bytes=2 * FEATURE_BATCH_BYTES):
            for language in pc.unique(batch["language"]):
                words = split_words(
                    batch["text"].filter(pc.equal(batch["language"], language))
                )
                word_counts = np.bincount(words.codes)
                for ngrams, ngram_to_word in _iter_ngram_hashes(words.vocabulary):
                    encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
                    counts = np.bincount(
                        encoded.indices, word_counts[ngram_to_word]
                    ).astype(int)
                    columns = [
                        pa.repeat(language, len(counts)),
                        encoded.dictionary,
                        counts,
                    ]
                    yield pa.record_batch(columns, ["language", "ngram", "uses"])

    counts_df = sample.mapInArrow(count_ngrams, "language int, ngram long, uses long")
    counts_df = materialize(
        counts_df.groupBy("language", "ngram").agg(F.sum("uses").alias("uses"))
    )
    totals_df = counts_df.groupBy("language").agg(F.sum("uses").alias("total"))
    # Subtract 1 so one occurrence in a low-resource language cannot exclude an n-gram from others.
    max_freq = F.max(expr("(uses - 1) / total")).over(Window.partitionBy("ngram"))
    return materialize(
        counts_df.join(broadcast(totals_df), "language")
        .withColumn("highest", max_freq)
        .filter(expr("uses / total") >= min_relative_freq * col("highest"))
        .select("language", "ngram")
    )


def _build_filter_bitsets(
    ngrams: DataFrame, num_languages: int, num_slots: int
) -> np.ndarray:
    """Build one row of 64-bit words per language filter, collecting only the aggregated words."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slots in _bloom_slots(
                batch["ngram"].to_numpy().view(np.uint64), num_slots
            ):
                word, bit = np.divmod(slots.astype(np.int64), 64)
                columns = {"language": batch["language"], "word": word, "bit": 1 << bit}
                yield pa.record_batch(columns)

    bits = ngrams.mapInArrow(set_bits, "language int, word long, bit long")
    merged = bits.groupBy("language", "word").agg(bit_or("bit").alias("bits")).toArrow()
    bitsets = np.zeros((num_languages, num_slots // 64), "<i8")
    bitsets[merged["language"].to_numpy(), merged["word"].to_numpy()] = merged[
        "bits"
    ].to_numpy()
    return bitsets
