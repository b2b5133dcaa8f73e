"""Export the tables for the application's document database."""

import logging
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickerloom.execution import run_in_parallel
from tickerloom.lake import LakeLike, Lake
from tickerloom.schemas import FILINGS, NEWS, STOCKS, TableSpec
from tickerloom.store.dumps import MAX_DOCUMENT_BYTES, describe_dump, write_dump

logger = logging.getLogger(__name__)

DUMP_FILES = TableSpec(
    "dump_files", "collection string, file_uri string, size_bytes bigint"
)
DUMP_OVERSIZED = TableSpec(
    "dump_oversized",
    "collection string, doc_key string, size_bytes bigint, sha256 string",
)


def document_store_export(
    spark: SparkSession,
    data: LakeLike,
    folder: str | None = None,
    max_bytes: int = MAX_DOCUMENT_BYTES,
) -> DataFrame:
    """Export the stocks, news and filings tables as BSON dumps and return each row's export status.

    Each run writes a full snapshot to a new subdirectory of `folder` (default: the warehouse's
    `dumps`). The `dump_files` manifest lists only the latest completed export, so interrupted or
    earlier exports contribute no documents. Documents over `max_bytes` are skipped and recorded in
    `dump_oversized`. Result rows marked `exported` are read back from the dump files.
    """
    lake = Lake.open(spark, data)
    export_dir = f"{folder or lake.warehouse + '/dumps'}/{uuid.uuid4().hex}"

    def export_table(spec: TableSpec) -> list[DataFrame]:
        df = lake.table(spec).read().select(spec.columns)
        results = write_dump(df, f"{export_dir}/{spec.name}", max_bytes)
        return [result.withColumn("collection", lit(spec.name)) for result in results]

    dumps = run_in_parallel(
        spark, *(partial(export_table, spec) for spec in (STOCKS, NEWS, FILINGS))
    )
    files, oversized = (
        reduce(DataFrame.union, dfs) for dfs in zip(*dumps, strict=True)
    )
    oversized = lake.table(DUMP_OVERSIZED).overwrite(oversized)
    files = lake.table(DUMP_FILES).overwrite(files)
    if count := oversized.count():
        logger.warning(
            "%d documents are too large to export; see %s", count, DUMP_OVERSIZED.name
        )
    exported = describe_dump(files).selectExpr(
        "split_part(file_uri, '/', -2) AS collection",
        "* EXCEPT (file_uri)",
        "true AS exported",
    )
    return exported.unionByName(oversized.withColumn("exported", lit(False)))
