"""Benchmark decontamination of training text, using only built-in Spark functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    flatten,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tickerloom.execution import materialize, with_column_once
from tickerloom.functions.binding import let
from tickerloom.llm.corpus import (
    select_keyed_texts,
    row_key,
    text_or_empty,
    join_document_results,
    anti_join_keys,
)
from tickerloom.operators.joins import prefiltered_join, lookup_join

# Every non-alphanumeric ASCII character is a word separator. They are listed individually because
# Java's regex engine matches that three times as fast as the equivalent ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Scan each full text and flag the words covered by a window from a `benchmark` item.

    `benchmark` has `item_id` and `text`. A window is `window_size` consecutive words of an item,
    with A-Z lowercased; a shorter item forms a single window. During the scan, each document window
    is hashed and checked against the broadcast set of benchmark hashes, or a broadcast Bloom filter
    if that set is too large. The few candidate matches are then verified word for word. Item IDs
    are joined only after matches are aggregated per document, so a phrase shared by many items does
    not cause join fan-out.

    Null or empty documents and items have no words. Items with a null ID still match but are not
    listed, and duplicate items are listed once. All document rows are returned, including
    duplicates and rows with a null `doc_id`. An empty benchmark matches nothing, and empty input
    gives an empty result.

    Returns:
        The documents with `n_words`, `n_hit`, the sorted `item_ids` of matching items, and
        `clean_text`: the text with matched words and their trailing separators removed.
    """
    windows = _build_benchmark_windows(benchmark, window_size)
    matched_positions = transform(
        collect_set(struct("position", size("words").alias("length"))),
        lambda hit: sequence(hit["position"], hit["position"] + hit["length"] - 1),
    )
    matches = _find_window_matches(documents, windows).groupBy("row_key", "item_set")
    matches = matches.agg(_flatten_distinct(matched_positions).alias("hit_words"))
    item_sets = windows.select("item_set", "item_ids").distinct()
    results = lookup_join(matches, item_sets, "item_set").groupBy("row_key")
    results = results.agg(
        _flatten_distinct(collect_list("hit_words")).alias("hit_words"),
        sort_array(_flatten_distinct(collect_list("item_ids"))).alias("item_ids"),
    )

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "n_words": regexp_count(text_or_empty(), lit(_WORD)).cast("long"),
            "n_hit": coalesce(array_size(result["hit_words"]), lit(0)).cast("long"),
            "item_ids": coalesce(result["item_ids"], array()),
            "clean_text": when(result.isNull(), col("text")).otherwise(
                _remove_words(col("text"), result["hit_words"])
            ),
        }

    return join_document_results(documents, results, build_columns)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and rows with a null
    `doc_id` are checked normally. An empty benchmark drops nothing, and empty input gives an empty
    result.
    """
    matches = _find_window_matches(
        documents, _build_benchmark_windows(benchmark, window_size)
    )
    return anti_join_keys(documents, row_key(), matches.select("row_key"))


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return distinct windows with `hash`, `words`, `item_ids` and the IDs' digest, `item_set`."""
    if window_size < 1:
        raise ValueError("A window has at least one word")
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    lengths = array(greatest(least(size("all_words"), lit(window_size)), lit(1)))
    return materialize(
        _explode_windows(items, lengths)
        .groupBy("hash", "words")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("item_set", unhex(sha2(to_json("item_ids"), 256)))
    )


def _find_window_matches(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Return one row per window match, with `row_key`, `position`, `words` and `item_set`."""
    lengths = [
        length for (length,) in windows.select(size("words")).distinct().collect()
    ]
    doc_windows = _explode_windows(
        select_keyed_texts(documents), lit(lengths).cast("array<int>")
    )
    candidates = prefiltered_join(
        doc_windows, windows.select("hash").distinct(), "hash"
    )
    return lookup_join(candidates, windows.drop("item_ids"), ["hash", "words"])


def _flatten_distinct(arrays: Column) -> Column:
    return array_distinct(flatten(arrays))


def _explode_windows(texts: DataFrame, lengths: Column) -> DataFrame:
    """Explode `text` into windows of the given lengths: 1-based `position`, `words` and `hash`."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    df = with_column_once(
        texts, "all_words", regexp_extract_all(lowercased, lit(_WORD), 0)
    )
    last_start = size("all_words") - col("length") + 1
    return (
        df.withColumn("length", explode(lengths))
        .withColumn(
            "position", explode(when(last_start > 0, sequence(lit(1), last_start)))
        )
        .withColumn("words", F.slice("all_words", col("position"), col("length")))
        .withColumn("hash", xxhash64("words"))
        .drop("text", "all_words", "length")
    )


def _remove_words(text: Column, positions: Column) -> Column:
    def join_remaining(tokens: Column) -> Column:
        remaining_positions = array_except(sequence(lit(1), size(tokens)), positions)
        return array_join(
            transform(remaining_positions, lambda i: element_at(tokens, i)), ""
        )

    tokens = regexp_extract_all(text, lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    return concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0), let(tokens, join_remaining)
    )
