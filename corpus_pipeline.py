"""Clean raw documents and pack them into training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve their input columns. Empty input produces empty output at
every stage; see the operators' docstrings for other edge cases.

    spark-submit corpus_pipeline.py <corpus folder> <output folder>

If a run is interrupted, rerun the same command to resume after the last completed stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, octet_length, struct, when

from tickerloom import build_session
from tickerloom.execution import materialize_stage
from tickerloom.llm.decontamination import drop_contaminated
from tickerloom.llm.language_id import identify_languages, learn_languages
from tickerloom.llm.line_dedup import dedup_lines
from tickerloom.llm.near_duplicates import drop_near_duplicates
from tickerloom.llm.packing import pack_documents
from tickerloom.llm.queries import (
    load_production_vocabulary,
    read_documents,
    read_table,
    with_piece_digests,
)
from tickerloom.llm.stages import run_stages

# Prose in a known language scores about 0.9; an even mix of two languages scores about 0.55.
MIN_LANGUAGE_SCORE = 0.3
# A document with 75% of its text repeated in other documents is effectively a near-duplicate.
MIN_RETAINED_RATIO = 0.25


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches no known language.

    Languages are learned from documents with a `lang` label. If there are no labeled documents,
    language scoring is skipped and every document containing a letter is kept.
    """
    language_filters = learn_languages(docs)
    if not language_filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_pack_row(docs), language_filters)
    return _unpack_row(scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE))


def remove_repeated_lines(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    min_own_share: float = MIN_RETAINED_RATIO,
) -> DataFrame:
    """Deduplicate frequently repeated lines, keeping each in the last document that contains it.

    Documents that lose lines are dropped if they end up blank or retain less than `min_own_share`
    of their bytes. These remnants of duplicates would not match their originals in the next stage.
    """
    deduped_df = dedup_lines(
        _pack_row(docs).withColumn("size", octet_length("text")), keep="last"
    )
    is_too_short = octet_length("text") < min_own_share * col("size")
    deduped_df = deduped_df.filter(
        ~((col("n_dropped") > 0) & (is_too_short | ~col("text").rlike(r"\S")))
    )
    row_struct = col("row")
    if "n_chars" in docs.columns:
        updated_length = when(col("n_dropped") > 0, length("text"))
        n_chars = coalesce(
            updated_length.cast(docs.schema["n_chars"].dataType), "row.n_chars"
        )
        row_struct = row_struct.withField("n_chars", n_chars)
    return _unpack_row(deduped_df.withColumn("row", row_struct))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an entire benchmark item or ten consecutive words from one."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a training sequence."""
    return with_piece_digests(pack_documents(docs, load_production_vocabulary()))


STAGES = [
    ("language_id", filter_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory, writing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_stage(docs, partial(stage, spark, sf_dir=sf_dir))
    return docs


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `row` struct that protects other columns from overwrites."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_row(docs: DataFrame) -> DataFrame:
    return docs.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; the last is the packed one"
    )
    options = parser.parse_args()
    for finished in run_stages(build_session(), STAGES, options.corpus, options.output):
        print(f"{finished.name}: {finished.rows} rows in {finished.path}")
