"""Queries that run each operator with production settings on the full tables of a corpus folder.

The folder holds `<table>.parquet` for `documents`, `embeddings`, `pages`, `benchmark` and `labels`.
Results contain digests of texts and ids, so runs can be compared without storing the full outputs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tickerloom.execution import new_scratch_path, repartition_if_small
from tickerloom.llm.decontamination import find_contamination
from tickerloom.llm.language_id import identify_languages, learn_languages
from tickerloom.llm.line_dedup import dedup_lines
from tickerloom.llm.minhash_dedup import minhash_groups
from tickerloom.llm.near_duplicates import near_duplicate_groups
from tickerloom.llm.packing import pack_documents, unpack_sequences
from tickerloom.llm.personal_data import DETECTORS, TERM_KIND, sanitize
from tickerloom.llm.prefix_trie import build_trie, with_terminal_digests
from tickerloom.llm.quality import fit_quality_model, score_quality
from tickerloom.llm.resampling import resample
from tickerloom.llm.superminhash import LshBanding
from tickerloom.llm.token_records import read_token_records, write_token_records
from tickerloom.llm.tokens import ID_TYPE, Vocabulary
from tickerloom.llm.vector_search import build_index, quantize, search
from tickerloom.llm.web_archives import read_indexes, read_records, write_packages

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"), "doc_id")


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 inner-product matches for every 100th embedding, quantized to 1/1024."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    queries = vectors.filter("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id")
    return search(build_index(vectors), queries, k=10)


def token_record_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records and return each stored record's length and checksum."""
    path = new_scratch_path(spark, "token-records")
    write_token_records(
        read_table(spark, folder, "documents"), path, load_production_vocabulary()
    )
    return read_token_records(spark, path).selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to ZIP-packaged web archives and read back each record's metadata."""
    pages = repartition_if_small(read_table(spark, folder, "pages"), "page_id")
    packages = write_packages(pages, new_scratch_path(spark, "web-archives"))
    return read_records(read_indexes(packages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 token ids and return each piece's position."""
    sequences = pack_documents(
        read_documents(spark, folder), load_production_vocabulary()
    )
    return with_piece_digests(sequences).drop("ids")


def with_piece_digests(sequences: DataFrame) -> DataFrame:
    """Return one row per piece of the packed sequences, with its `ids` and their checksum."""
    digest = crc32("ids").alias("ids_crc32")
    return unpack_sequences(sequences).select(
        "doc_id",
        "start",
        "length",
        digest,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 75% Jaccard similarity of five-word shingles."""
    return near_duplicate_groups(read_documents(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate frequent lines, keeping them in the last document, and summarize each result."""
    return dedup_lines(read_documents(spark, folder), keep="last").selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 75% of the documents and predict every document's language."""
    documents = read_documents(spark, folder).withColumn(
        "held_out", _assign_fold(4) == 2
    )
    language_filters = learn_languages(documents.filter("NOT held_out"))
    return identify_languages(documents, language_filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of personal data and disclosive terms in each document."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    detected_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return sanitize(read_documents(spark, folder)).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS),
        sha2(serialize_spans(detected_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(read_documents(spark, folder), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 80% of the labels and score every document's quality."""
    documents = read_documents(spark, folder)
    is_held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        documents, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def minhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents at 80% Jaccard similarity of four-word shingles and keep one per group."""
    return minhash_groups(
        read_documents(spark, folder), words=4, banding=LshBanding(percent=80)
    )


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the conversation prefix trie's nodes, identified by minimum `conv_id` and depth."""
    return with_terminal_digests(build_trie(turns, conversations)).drop(
        "node", "parent"
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Select 10% of the documents by importance resampling towards the benchmark's word usage."""
    target = read_table(spark, folder, "benchmark")
    return resample(
        read_documents(spark, folder), target, percent=10, min_words=20, seed=2024
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
