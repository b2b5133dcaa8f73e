"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
import struct
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_arrow_table, frame

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int",
}

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = """
    row_key _row_key found Results row key line hash ids start length position words rank value
    language label tag band pool check payload refers_to pivot floor
""".split()

Row = tuple[int | None, str | None]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return with_conflicting_columns(
        frame(spark, list(rows), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert set(df.select(CONFLICTING_COLUMNS).first()) == {"extra"}


def make_edge_case_rows(first_id: int = 9000) -> list[Row]:
    """Return rows with null, empty and blank text, a duplicate row and a row with a null ID."""
    texts = [None, "", " \n\t ", "twice over"]
    return [
        *enumerate(texts, first_id),
        (first_id + 3, "twice over"),
        (None, "nameless one"),
    ]


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def pack_token_ids(token_ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def read_rows(folder: Path, table_name: str) -> list[dict]:
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()


def write_corpus(folder: Path, **tables: Sequence[dict | tuple]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
