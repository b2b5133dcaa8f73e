"""Discovery of Parquet and raw-file inputs in a landing folder."""

import re
from collections.abc import Iterable
from datetime import datetime
from urllib.parse import unquote
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom.schemas import LANDING_SCHEMAS
from tickerloom.sources.downloads import FORMATS, LandingInput, list_downloads
from tickerloom.sources.filing_tree import FilingScope, read_filing_tree
from tickerloom.sources.raw_pages import list_pages
from tickerloom.store.files import Folder

_file_streams: WeakSet[DataFrame] = WeakSet()


def find_landed(
    spark: SparkSession,
    landing_path: str,
    input_name: str,
    run_time: datetime,
    scope: FilingScope | None = None,
) -> LandingInput | None:
    """Find `<input_name>.parquet`, else the raw download folder `<input_name>`, else return None.

    Built-in inputs use their declared schemas; other schemas are inferred from the files. For a
    filing tree, only the folders in `scope` are listed.
    """
    folder = Folder(spark, landing_path)
    path = f"{landing_path}/{input_name}"
    if folder.has(f"{input_name}.parquet"):
        reader = (
            spark.read.schema(LANDING_SCHEMAS[input_name])
            if input_name in LANDING_SCHEMAS
            else spark.read
        )
        return LandingInput(reader.parquet(f"{path}.parquet"))
    if not folder.has(input_name):
        return None
    if input_name in ("filing_files", "xbrl_files"):
        return LandingInput(read_filing_tree(spark, path, run_time, scope))
    if input_name == "article_pages":
        return list_pages(spark, path)
    return list_downloads(spark, path, input_name) if input_name in FORMATS else None


def read_parquet_files(
    spark: SparkSession, schema: StructType, uris: Iterable[str]
) -> DataFrame:
    """Read Parquet files from URIs reported by Spark, escaping any glob characters."""
    literal_paths = (re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris)
    return spark.read.schema(schema).parquet(*literal_paths)


def landed_stream(
    spark: SparkSession,
    folder: str,
    input_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files for `input_name` as they arrive in `folder` or its subfolders."""
    reader = spark.readStream.schema(LANDING_SCHEMAS[input_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(folder)
    _file_streams.add(stream)
    return stream


def is_whole_file_stream(stream: DataFrame) -> bool:
    """Return True for an untransformed `landed_stream`, whose micro-batches are whole files."""
    return stream in _file_streams
