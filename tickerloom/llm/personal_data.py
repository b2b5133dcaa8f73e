"""Mask personal data (PII) and the terms that disclose it, using only built-in Spark functions.

Masking an address is of little use if a rare word occurs only alongside that address. Following
Sanchez and Batet (2016), every detected value is treated as a protected entity `c`, and corpus-wide
document frequencies are used to estimate, for each co-occurring term `t`,

    information(c)   = log(N / n(c))
    disclosure(c, t) = log(N * n(c, t) / (n(c) * n(t)))

A term that discloses more than a given fraction of an entity's information is also masked.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    explode,
    expr,
    least,
    length,
    lit,
    log,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickerloom.execution import materialize
from tickerloom.functions.binding import let
from tickerloom.llm.corpus import select_keyed_texts, join_document_results
from tickerloom.operators.joins import prefiltered_join, lookup_join


class Detector(NamedTuple):
    """A detection rule for one kind of personal data.

    Attributes:
        kind: The name used in spans and masks.
        pattern: A Java regular expression. Its leftmost non-overlapping matches are used.
        is_valid: A SQL predicate on the matched `value`. Invalid matches are dropped without
            retrying a shorter match.
        entity: A SQL expression that normalizes all variants of a value to the same key.
        clue: A substring present in every match. Texts without it are skipped.
    """

    kind: str
    pattern: str
    is_valid: str = "true"
    entity: str = "lower(value)"
    clue: str = ""


TERM_KIND = "term"

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_PASSES_LUHN = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, n) -> total + if(n > 9, n - 9, n)) % 10 = 0"""

# The lookbehinds and possessive quantifiers do not change the matches. They keep the scan of a long
# run of letters or digits linear and avoid stack overflows.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> try_cast(part AS int) <= 255)",
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        f"if(length({_DIGITS}) <= 19, {_PASSES_LUHN}, false)",
        _DIGITS,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 9 AND 15",
        _DIGITS,
        clue="+",
    ),
)

_TERM_DETECTOR = Detector(TERM_KIND, r"[\p{L}\p{M}\p{N}]+")
_STEM_CHARS = 3
# Documents with more entities are handled as entity-dense. This affects performance, not results.
_MAX_ENTITIES_TO_EXPLODE = 16
_CLASS_COLUMNS = ["entity_class", "term_class"]


def sanitize(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_disclosure: float = 0.9,
    min_support: int = 2,
) -> DataFrame:
    """Add `spans`, the personal data found in each full text, and `sanitized`, the masked text.

    A span has a `kind`, a `start` and exclusive `end` as zero-based code point offsets, and a
    `mask`. Spans are sorted by start, then by detector order; spans of different kinds may overlap.
    Detected values are replaced by a placeholder such as `[EMAIL]`. A disclosive term, of kind
    `term`, is masked in the documents that contain its entity. It is generalized to its prefix if
    that is common enough to stay within the disclosure limit, and otherwise replaced by `[TERM]`.

    Null and empty texts have no spans and are unchanged. Every row is returned, with or without a
    `doc_id`. Duplicate rows get the same spans and count once towards support. Empty input gives an
    empty result.

    Args:
        max_disclosure: The fraction of an entity's information, below 1, that a term may disclose.
        min_support: The minimum number of documents in which a term and an entity must co-occur.
            With only one, every rare word would appear to disclose the entity.
    """
    texts = select_keyed_texts(documents)
    detected_spans = materialize(_detect_spans(texts, detectors))
    disclosive_spans = _find_disclosive_spans(
        texts, detected_spans, documents.count(), max_disclosure, min_support
    )
    spans = detected_spans.drop("entity").unionByName(
        disclosive_spans.withColumn("rank", lit(len(detectors)))
    )
    span_window = Window.partitionBy("row_key").orderBy("start", "rank")
    masked_to = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct("start", "rank", "end", "kind", "mask", "masked_to")
    document_spans = (
        spans.withColumn("masked_to", coalesce(masked_to, lit(0)))
        .filter((col("kind") != TERM_KIND) | (col("end") > col("masked_to")))
        .groupBy("row_key")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        fields = ("kind", "start", "end", "mask")
        output_spans = transform(
            result["spans"], lambda s: struct(*(s[f].alias(f) for f in fields))
        )
        return {
            "spans": coalesce(output_spans, array()),
            "sanitized": when(result.isNull(), col("text")).otherwise(
                _mask_spans(col("text"), result["spans"])
            ),
        }

    return join_document_results(documents, document_spans, build_output_columns)


def _find_matches(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per match with `row_key`, detector `rank`, `value`, `start` and `end`.

    Spark has no function for the offsets of all matches, so they are computed as a running total of
    the lengths of the matches and of the gaps obtained by splitting on the same pattern.
    """

    def extract_matches(detector: Detector) -> Column:
        def zip_with_gap_lengths(values: Column) -> Column:
            gaps = F.slice(split("text", detector.pattern), 1, size(values))
            pairs = zip_with(
                gaps, values, lambda gap, value: struct(length(gap), value)
            )
            return when(
                size(values) > 0, pairs.cast("array<struct<gap: int, value: string>>")
            )

        matches = let(
            regexp_extract_all("text", lit(detector.pattern), 0), zip_with_gap_lengths
        )
        return when(col("text").contains(detector.clue), matches)

    matches_by_detector = posexplode(array(*map(extract_matches, detectors))).alias(
        "rank", "matches"
    )
    match_window = Window.partitionBy("row_key", "rank").orderBy("number")
    return (
        texts.select("row_key", matches_by_detector)
        .select("row_key", "rank", posexplode("matches").alias("number", "match"))
        .select("row_key", "rank", "number", "match.*")
        .repartition("row_key")
        .distinct()
        .withColumn("end", F.sum(col("gap") + length("value")).over(match_window))
        .selectExpr("row_key", "rank", "value", "end - length(value) AS start", "end")
    )


def _detect_spans(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    def select_by_detector(values: list[Column]) -> Column:
        cases = [when(col("rank") == rank, value) for rank, value in enumerate(values)]
        return coalesce(*cases)

    return (
        _find_matches(texts, detectors)
        .filter(select_by_detector([expr(detector.is_valid) for detector in detectors]))
        .withColumn(
            "kind", select_by_detector([lit(detector.kind) for detector in detectors])
        )
        .withColumn(
            "value",
            select_by_detector([expr(detector.entity) for detector in detectors]),
        )
        .selectExpr(
            "*",
            "concat('[', upper(kind), ']') AS mask",
            "kind || ':' || value AS entity",
        )
        .drop("value")
    )


def _find_disclosive_spans(
    texts: DataFrame,
    detected_spans: DataFrame,
    total: int,
    max_disclosure: float,
    min_support: int,
) -> DataFrame:
    """Return the spans of terms that exceed the disclosure limit of an entity in their document."""
    protected_entities = _find_protected_entities(
        detected_spans, min_support
    ).withColumn("allowed", max_disclosure * log(total / col("n_entity")))
    texts_with_entities = prefiltered_join(
        texts, protected_entities.select("row_key").distinct(), "row_key"
    )
    term_spans = _find_matches(texts_with_entities, [_TERM_DETECTOR]).selectExpr(
        "row_key", "lower(value) AS term", "start", "end"
    )
    term_spans = materialize(term_spans)
    doc_frequencies = materialize(_count_document_frequencies(texts, min_support))
    terms = materialize(
        lookup_join(
            term_spans.select("row_key", "term").distinct(), doc_frequencies, "term"
        )
    )
    disclosive_terms = _find_disclosive_terms(
        terms, protected_entities, total, min_support
    )

    # A stem is at least as frequent as any of its terms, and discloses at most its own information.
    stem = substring("term", 1, _STEM_CHARS).alias("stem")
    stem_frequencies = doc_frequencies.groupBy(stem).agg(
        F.max("n_term").alias("n_stem")
    )
    is_stem_safe = log(total / col("n_stem")) <= col("allowed")
    mask = when(is_stem_safe, expr("stem || '*'")).otherwise(f"[{TERM_KIND.upper()}]")
    return (
        lookup_join(disclosive_terms.select("*", stem), stem_frequencies, "stem")
        .join(term_spans, ["row_key", "term"])
        .select(
            "row_key", "start", "end", lit(TERM_KIND).alias("kind"), mask.alias("mask")
        )
    )


def _find_disclosive_terms(
    terms: DataFrame, protected_entities: DataFrame, total: int, min_support: int
) -> DataFrame:
    """Return each disclosive `row_key` and `term` with the lowest `allowed` limit it exceeds.

    Documents with few entities are exploded into entity-term pairs. For entity-dense documents,
    entities that occur in exactly the same dense documents form an equivalence class, as do terms,
    and only classes are paired. A pair's co-occurrence count is its count in sparse documents plus
    that of its classes. The row count for a directory and its mirrors is therefore linear in their
    length rather than quadratic.
    """

    def is_disclosive(pair_count: Column) -> Column:
        disclosure = log(pair_count / col("n_entity") * total / col("n_term"))
        return (pair_count >= min_support) & (disclosure > col("allowed"))

    def merge_min_limits(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        combined = left.select(*keys, "allowed").union(right.select(*keys, "allowed"))
        return combined.groupBy(*keys).agg(F.min("allowed").alias("allowed"))

    entity_counts = protected_entities.groupBy("row_key").count()
    dense_docs = materialize(
        entity_counts.filter(col("count") > _MAX_ENTITIES_TO_EXPLODE).select("row_key")
    )
    dense_terms, sparse_terms = _with_classes(terms, "term", dense_docs)
    dense_entities, sparse_entities = _with_classes(
        protected_entities, "entity", dense_docs
    )
    class_pairs = materialize(
        dense_terms.select("row_key", "term_class")
        .distinct()
        .join(dense_entities.select("row_key", "entity_class").distinct(), "row_key")
    )
    dense_counts = class_pairs.groupBy(_CLASS_COLUMNS).agg(count("*").alias("n_lists"))
    disclosive_in_dense = (
        dense_counts.filter(col("n_lists") >= min_support)
        .join(dense_entities.drop("row_key", "entity").distinct(), "entity_class")
        .join(dense_terms.drop("row_key").distinct(), "term_class")
        .filter(is_disclosive(col("n_lists")))
    )

    # Most terms are too frequent to exceed the limit even at the maximum possible co-occurrence.
    could_disclose = is_disclosive(least("n_entity", "n_term"))
    candidate_pairs = materialize(
        sparse_terms.join(sparse_entities, "row_key").filter(could_disclose)
    )
    sparse_counts = candidate_pairs.groupBy(
        candidate_pairs.drop("row_key").columns
    ).count()
    combined_counts = lookup_join(sparse_counts, dense_counts, _CLASS_COLUMNS, "left")
    disclosive_overall = materialize(
        combined_counts.filter(is_disclosive(expr("count + coalesce(n_lists, 0)")))
    )

    dense_results = merge_min_limits(
        disclosive_overall, disclosive_in_dense, *_CLASS_COLUMNS, "term"
    ).join(class_pairs, _CLASS_COLUMNS)
    sparse_results = lookup_join(
        candidate_pairs, disclosive_overall, ["entity", "term"], "left_semi"
    )
    return merge_min_limits(dense_results, sparse_results, "row_key", "term")


def _with_classes(
    df: DataFrame, name: str, dense_docs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add `<name>_class` and split the rows into those of entity-dense documents and the rest.

    The class is null if no dense document contains the value in column `name`.
    """
    dense_rows = materialize(df.join(dense_docs, "row_key", "left_semi"))
    classes = dense_rows.groupBy(name).agg(
        bit_xor(xxhash64("row_key")).alias(f"{name}_class")
    )
    sparse_rows = df.join(dense_docs, "row_key", "left_anti")
    return lookup_join(dense_rows, classes, name), lookup_join(
        sparse_rows, classes, name, "left"
    )


def _find_protected_entities(detected_spans: DataFrame, min_support: int) -> DataFrame:
    """Return `row_key`, `entity` and `n_entity` for entities in at least `min_support` documents.

    Entities that occur in exactly the same documents have identical statistics and are merged, so
    duplicates of a long address list pair each term with one entity rather than thousands.
    """
    mentions = detected_spans.select("row_key", "entity").distinct()
    entity_stats = mentions.groupBy("entity").agg(
        count("*").alias("n_entity"), bit_xor(xxhash64("row_key")).alias("holders")
    )
    supported_mentions = lookup_join(
        mentions, entity_stats.filter(col("n_entity") >= min_support), "entity"
    )
    return materialize(
        supported_mentions.selectExpr(
            "row_key", "holders AS entity", "n_entity"
        ).distinct()
    )


def _count_document_frequencies(texts: DataFrame, min_support: int) -> DataFrame:
    """Return the document frequency, `n_term`, of each `term` that meets `min_support`."""
    tokens = array_distinct(regexp_extract_all("text", lit(_TERM_DETECTOR.pattern), 0))
    terms = array_distinct(transform(tokens, lambda token: lower(token)))
    grouped_terms = texts.select(explode(terms).alias("term")).groupBy("term")
    return grouped_terms.agg(count("*").alias("n_term")).filter(
        col("n_term") >= min_support
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its mask. Fixed-width UTF-32 allows slicing without a text scan."""

    def apply_masks(utf32_text: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            byte_position = (4 * start + 1).cast("int")
            byte_length = (4 * (end - start)).cast("int")
            # Prepend a byte order mark so a leading U+FEFF in the slice is not mistaken for one.
            with_bom = concat(
                lit(b"\x00\x00\xfe\xff"),
                substring(utf32_text, byte_position, byte_length),
            )
            return decode(with_bom, "UTF-32")

        def build_masked_segment(span: Column) -> Column:
            segment = concat(
                decode_slice(span["masked_to"], span["start"]), span["mask"]
            )
            return when(span["end"] > span["masked_to"], segment)

        trailing_text = decode_slice(array_max(spans["end"]), length(utf32_text) / 4)
        return concat(
            array_join(transform(spans, build_masked_segment), ""), trailing_text
        )

    return let(encode(make_valid_utf8(text), "UTF-32"), apply_masks)
