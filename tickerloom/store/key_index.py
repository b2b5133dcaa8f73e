"""Key lookups on large tables without a full scan or shuffle of the stored keys.

Data folders are immutable, so the keys of a large folder are indexed once in a bucketed Spark table
stored alongside it. Small batches use an IN filter, which enables bucket pruning. Large batches are
repartitioned to match the buckets, so the index is never shuffled. Small folders are just scanned.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tickerloom.operators.merge import filter_new_rows
from tickerloom.schemas import TableSpec
from tickerloom.store.files import Folder
from tickerloom.store.table import Table

# Session config key for the bucket size. Folders that fit in a single bucket are not indexed.
KEYS_PER_BUCKET = "spark.tickerloom.keysPerBucket"

_MAX_BUCKETS = 100_000
_MAX_LITERAL_KEYS = 10_000
_HASH_COLUMN = "_key_hash"


def not_stored(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows whose key is not yet in the table."""
    return filter_new_rows(df, lookup_stored_keys(table, df), table.spec)


def lookup_stored_keys(
    table: Table,
    lookup_keys: DataFrame,
    also: Sequence[str] = (),
    keys_per_bucket: int | None = None,
) -> DataFrame:
    """Return the stored keys that match `lookup_keys`, possibly with other keys and duplicates.

    Args:
        also: Extra columns to include with the keys. Must be the same in every call for a table.
        keys_per_bucket: Bucket size for folders not yet indexed. Defaults to the session config.
    """
    spec, version = table.spec, table.version
    bucket_size = keys_per_bucket or int(
        table.spark.conf.get(KEYS_PER_BUCKET, "1000000")
    )
    columns = [*spec.keys, *also]
    if (
        not spec.keys
        or not version.folders
        or version.notes.get("table_rows", math.inf) <= bucket_size
    ):
        return table.read().select(columns)

    indexes = [
        _get_or_build_key_index(table, folder, columns, bucket_size)
        for folder in version.folders
    ]
    hashes = lookup_keys.select(_key_hash(spec)).distinct()
    collected_hashes = (
        hashes.take(_MAX_LITERAL_KEYS + 1)
        if any(num_buckets > 1 for _, num_buckets in indexes)
        else []
    )

    def filter_index(keys: DataFrame, num_buckets: int) -> DataFrame:
        if num_buckets <= 1:
            return keys
        if len(collected_hashes) <= _MAX_LITERAL_KEYS:
            return keys.filter(
                f"{_HASH_COLUMN} IN ({', '.join(f'{key_hash}L' for (key_hash,) in collected_hashes) or 'NULL'})"
            )
        partitioned_hashes = hashes.repartition(num_buckets, _HASH_COLUMN).hint(
            "shuffle_hash"
        )
        return keys.join(partitioned_hashes, _HASH_COLUMN, "left_semi")

    return reduce(
        DataFrame.union, (filter_index(*index).select(columns) for index in indexes)
    )


def _get_or_build_key_index(
    table: Table, folder: str, columns: Sequence[str], keys_per_bucket: int
) -> tuple[DataFrame, int]:
    """Return a data folder's keys and bucket count, building the index on first use.

    An index is committed only once its manifest exists, so a partial write is never read.
    """
    spark = table.spark
    manifest_name = f"{folder}.json"
    index_root = Folder(spark, f"{table.location}/keys")
    df = spark.read.schema(table.spec.ddl).parquet(f"{table.location}/data/{folder}")
    keys = df.select(*columns, _key_hash(table.spec))
    if not index_root.has(manifest_name):
        num_buckets = min(math.ceil(keys.count() / keys_per_bucket), _MAX_BUCKETS)
        index_id = uuid.uuid4().hex
        if num_buckets > 1:
            writer = (
                keys.repartition(num_buckets, _HASH_COLUMN)
                .write.bucketBy(num_buckets, _HASH_COLUMN)
                .sortBy(_HASH_COLUMN)
            )
            with _temporary_table_name(spark) as table_name:
                writer.saveAsTable(
                    table_name, "parquet", path=f"{index_root.uri}/{index_id}"
                )
        index_root.create_text(manifest_name, json.dumps([index_id, num_buckets]))

    index_id, num_buckets = json.loads(index_root.read_text(manifest_name))
    if num_buckets <= 1:
        return keys, num_buckets
    location = f"{index_root.uri}/{index_id}".replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(f"""
            CREATE TABLE {table_name} ({keys.schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({_HASH_COLUMN}) INTO {num_buckets} BUCKETS LOCATION '{location}'
        """)
        return spark.table(table_name), num_buckets


def _key_hash(spec: TableSpec) -> Column:
    typed_keys = (col(f"`{key}`").cast(spec.schema[key].dataType) for key in spec.keys)
    return xxhash64(*typed_keys).alias(_HASH_COLUMN)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. Dropping an external table keeps its files.
    """
    table_name = f"tickerloom_keys_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
