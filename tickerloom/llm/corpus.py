"""Shared helpers for document tables, which must have `doc_id` and `text` columns.

A `doc_id` identifies one document, so rows that share it are expected to be duplicates. Other
columns are never read, so their names cannot collide with an operator's intermediate columns. When
an operator adds columns to its input, they overwrite existing columns of the same name.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.execution import (
    materialize,
    get_max_broadcast_rows,
    materialize_with_metrics,
    with_column_once,
)
from tickerloom.llm.batches import limit_batch_bytes, rows_to_batches, iter_rows
from tickerloom.operators.joins import with_bloom_flag
from tickerloom.session import configure

ROW_KEY_TYPE = "struct<id: long, text_hash: long>"

# Maximum bytes of text per feature extraction batch. Features can be up to 80x the input size.
FEATURE_BATCH_BYTES = 1 << 20


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    configure(documents.sparkSession)
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty(text_col: str = "text") -> Column:
    return coalesce(col(text_col).cast("string"), lit(""))


def row_key() -> Column:
    """Build the join key for document results. The text hash disambiguates null or reused IDs."""
    text_hash = xxhash64(text_or_empty())
    return struct(col("doc_id").cast("long").alias("id"), text_hash.alias("text_hash"))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select `row_key` and `text`. The key is computed once, even if the row is later exploded."""
    return with_column_once(select_texts(documents), "row_key", row_key()).select(
        "row_key", "text"
    )


def hash_to_unit_interval(key_col: str) -> Column:
    """Hash the key to a number in [0, 1) for deterministic sampling."""
    return pmod(xxhash64(lit("sample"), key_col), lit(1 << 52)) / (1 << 52)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_document_results(
    documents: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `results` on `row_key` and add the columns returned by `build_columns`.

    The non-key columns of `results` must be arrays. `build_columns` receives them as a struct,
    which is null for unmatched documents. Results are broadcast if their total element count is
    small. Otherwise, a Bloom filter on their keys limits the shuffle to candidate matches.
    """
    results = materialize(results)
    array_cols = results.drop("row_key").columns
    num_keys, num_elements = results.agg(
        count("*"), F.sum(sum(map(size, array_cols)))
    ).first()
    lookup = results.select("row_key", struct(*array_cols).alias("found"))

    broadcast = (num_elements or 0) <= get_max_broadcast_rows(documents.sparkSession)
    result_col = unique_column_name(documents, "found")
    df = _join_lookup(documents, row_key(), lookup, num_keys, broadcast).toDF(
        *documents.columns, result_col
    )
    return df.withColumns(build_columns(col(result_col))).drop(result_col)


def with_lookup_value(
    df: DataFrame, output_col: str, key: Column, mapping: DataFrame
) -> DataFrame:
    """Look up `key` in the (key, value) table `mapping` and add the value as `output_col`.

    Intended for sparse lookups: unmatched rows get null, and only candidate matches are shuffled.
    """
    lookup, metrics = materialize_with_metrics(
        mapping.toDF("row_key", "found"), keys="1"
    )
    broadcast = metrics["keys"] <= get_max_broadcast_rows(df.sparkSession)
    return _join_lookup(df, key, lookup, metrics["keys"], broadcast).toDF(
        *df.columns, output_col
    )


def anti_join_keys(
    documents: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Anti join on the single-column `excluded_keys`, shuffling only candidate matches."""
    lookup, metrics = materialize_with_metrics(
        excluded_keys.toDF("row_key").distinct(), keys="1"
    )
    broadcast = metrics["keys"] <= get_max_broadcast_rows(documents.sparkSession)
    flagged_keys = lookup.withColumn("found", lit(True))
    joined_df = _join_lookup(documents, key, flagged_keys, metrics["keys"], broadcast)
    return joined_df.where("found IS NULL").drop("found").toDF(*documents.columns)


def _join_lookup(
    documents: DataFrame, key: Column, lookup: DataFrame, num_keys: int, broadcast: bool
) -> DataFrame:
    """Left join `lookup` on `key`, returning the input columns renamed by position plus `found`."""
    aliases = [f"column_{i}" for i in range(len(documents.columns))]
    keyed_df = documents.select("*", key).toDF(*aliases, "row_key")
    if broadcast:
        joined_df = keyed_df.join(F.broadcast(lookup), "row_key", "left")
    else:
        flagged_df = with_bloom_flag(keyed_df, lookup, "row_key", num_keys)
        joined_df = flagged_df.where("maybe_present").join(lookup, "row_key", "left")
        joined_df = joined_df.unionByName(
            flagged_df.where("NOT maybe_present"), allowMissingColumns=True
        )
    return joined_df.select(*aliases, "found")


def map_partition_rows(
    df: DataFrame, map_fn: Callable[[Iterator[dict]], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition's rows through `map_fn`, for per-file or per-record processing."""
    return df.mapInArrow(
        lambda batches: rows_to_batches(map_fn(iter_rows(batches)), schema),
        from_arrow_schema(schema),
    )


def with_text_results(
    documents: DataFrame,
    compute: Callable[[pa.Array], list[pa.Array]],
    **column_types: str,
) -> DataFrame:
    """Add the columns in `column_types` by running `compute` on bounded, non-null text batches."""
    configure(documents.sparkSession)
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in column_types.items()
    )

    @arrow_udf(schema)
    def compute_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = (pa.record_batch({"text": texts}) for texts in batches)
        for batch in limit_batch_bytes(record_batches, max_bytes=FEATURE_BATCH_BYTES):
            yield pa.StructArray.from_arrays(compute(batch["text"]), list(column_types))

    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its output.
    temp_col = unique_column_name(documents, "results")
    df = documents.withColumn(
        temp_col, compute_results.asNondeterministic()(text_or_empty())
    )
    return df.withColumns(
        {column: col(temp_col)[column] for column in column_types}
    ).drop(temp_col)
