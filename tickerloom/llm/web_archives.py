"""Read and write web archives packaged as ZIP files in the WACZ layout.

A package contains WARC files under `archive/` and their CDXJ indexes under `indexes/`. The WARC
files are stored rather than deflated, and each record is gzipped individually, so a record can be
fetched with a single byte-range read without extracting the package.
"""

import gzip
import hashlib
import io
import json
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tickerloom.execution import materialize
from tickerloom.llm.batches import iter_rows
from tickerloom.llm.corpus import map_partition_rows, text_or_empty, with_lookup_value
from tickerloom.llm.shards import (
    create_shard,
    create_output_folder,
    open_shard,
    read_range,
    get_read_parallelism,
    generate_shard_name,
)
from tickerloom.llm.warc import RECORD_SCHEMA, format_record, parse_record, target_uri
from tickerloom.llm.zip_directory import DEFLATED, STORED, Member, list_members
from tickerloom.operators.joins import lookup_join
from tickerloom.store.files import Folder

_WARC_NAME = "data.warc.gz"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_MAX_RECORDS = 200_000
_READ_BYTES = 1 << 20
_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_packages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    package_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
    compression: int = 1,
) -> DataFrame:
    """Write a WARC record for each row of `page_id`, `url` and `html` to packages in a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest `page_id`
    is written as a response and the others as revisits of it. Duplicates are detected by SHA-256
    on a narrow projection. If there are too many revisits to broadcast, only candidate revisit
    pages are shuffled, and they are distributed evenly.

    A null `html` becomes an empty payload, and a missing URL becomes `urn:page:<page_id>`. Rows
    with a null `page_id` are dropped. Duplicate rows each produce an identical record. Empty input
    produces no packages.

    Args:
        package_bytes: WARC file size at which a task rolls over to a new package.
        captured_at: Capture timestamp for the records. Defaults to the current time.
        compression: The gzip compression level.

    Returns:
        The written packages, as returned by `list_packages`.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, path)
    date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payloads = pages.dropna(subset="page_id").select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    revisits = _find_revisits(payloads, min_revisit_bytes)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        for first_row in rows:
            name = generate_shard_name(".wacz")
            with create_shard(f"{folder}/{name}") as file:
                _write_package(
                    file, chain([first_row], rows), date, package_bytes, compression
                )
            yield pa.record_batch({"name": [name]})

    with_refers_to = with_lookup_value(payloads, "refers_to", _page_key(), revisits)
    with_refers_to.mapInArrow(write_partition, "name string").write.parquet(
        f"{folder}/packages"
    )
    return list_packages(spark, path)


def list_packages(spark: SparkSession, path: str) -> DataFrame:
    """Return the URI (`package`) of every package that `write_packages` completed in a folder."""
    names = spark.read.schema("name string").parquet(f"{path}/packages")
    return names.select(
        concat(lit(f"{Folder(spark, path).uri}/"), "name").alias("package")
    )


def read_indexes(packages: DataFrame) -> DataFrame:
    """Return the `package`, `url`, byte `offset` and `length` of every indexed record.

    `packages` has a `package` column of URIs, which may point to the output of any WACZ writer.
    Only ZIP directories and indexes are read. Filter the result to fetch a subset of the records.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with open_shard(row["package"]) as file:
                yield from (row | entry for entry in _read_index_entries(file))

    repartitioned = packages.select("package").repartition(
        get_read_parallelism(packages.sparkSession)
    )
    return map_partition_rows(repartitioned, read_partition, _INDEX_ENTRY_SCHEMA)


def read_records(entries: DataFrame, span_bytes: int = 4 << 20) -> DataFrame:
    """Fetch, validate and parse the records for index entries returned by `read_indexes`.

    Packages are partitioned into ranges of `span_bytes`, so large packages are read in parallel.

    Returns:
        `record_id`, `page_id`, `url`, `record_type`, `refers_to` (the `page_id` that a revisit
        duplicates), `payload_bytes`, `payload_digest` (hex SHA-1) and `payload`. A revisit has the
        size and digest of the full payload, but no `payload`. Records from other writers have no
        page ids.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for package, package_entries in groupby(rows, lambda entry: entry["package"]):
            with open_shard(package) as file:
                buffer, buffer_offset = b"", 0
                for entry in package_entries:
                    offset, length = entry["offset"], entry["length"]
                    # Read ahead so that adjacent records are served from the same buffer.
                    if offset + length > buffer_offset + len(buffer):
                        read_size = max(length, min(_READ_BYTES, file.size() - offset))
                        buffer, buffer_offset = (
                            read_range(file, offset, read_size),
                            offset,
                        )
                    yield parse_record(
                        buffer[offset - buffer_offset : offset - buffer_offset + length]
                    )

    span_id = floor(col("offset") / span_bytes)
    repartitioned = (
        entries.select("package", "offset", "length")
        .repartition(get_read_parallelism(entries.sparkSession), "package", span_id)
        .sortWithinPartitions("package", "offset")
    )
    return map_partition_rows(repartitioned, read_partition, RECORD_SCHEMA)


def _page_key() -> Column:
    """Build the revisit join key, which distinguishes payloads that share a `page_id`."""
    return struct("page_id", xxhash64("payload").alias("check"))


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return each duplicate page's `key` and the `page_id` of its original (`refers_to`)."""
    digests = materialize(
        payloads.filter(F.length("payload") >= min_bytes).select(
            "page_id",
            _page_key().alias("key"),
            unhex(sha2("payload", 256)).alias("digest"),
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = lookup_join(digests, originals, "digest").filter(
        "page_id != refers_to"
    )
    return duplicates.select("key", "refers_to").distinct()


def _write_package(
    file: pa.NativeFile,
    pages: Iterator[dict],
    date: datetime,
    max_bytes: int,
    compression: int,
) -> None:
    """Write pages until the size or record limit is reached, buffering only the index in memory."""
    warc_date = f"{date:%Y-%m-%dT%H:%M:%SZ}"
    index_date = f"{date:%Y%m%d%H%M%S}"
    index_lines = []
    size = 0
    digest = hashlib.sha256()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as archive:
            for page in pages:
                record = format_record(page, warc_date, compression)
                url = target_uri(page["page_id"], page["url"])
                entry = {
                    "url": url,
                    "filename": _WARC_NAME,
                    "offset": size,
                    "length": len(record),
                }
                index_lines.append(
                    f"{_surt_key(url)} {index_date} {json.dumps(entry)}\n".encode()
                )
                size += archive.write(record)
                digest.update(record)
                if size >= max_bytes or len(index_lines) == _MAX_RECORDS:
                    break
        index = b"".join(sorted(index_lines))
        package.writestr("indexes/index.cdxj", index)
        resources = [
            _build_resource_descriptor(
                f"archive/{_WARC_NAME}", size, digest.hexdigest()
            ),
            _build_resource_descriptor(
                "indexes/index.cdxj", len(index), hashlib.sha256(index).hexdigest()
            ),
        ]
        manifest = {
            "profile": "data-package",
            "created": warc_date,
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))


def _build_resource_descriptor(path: str, size: int, sha256: str) -> dict:
    return {
        "name": path.split("/")[-1],
        "path": path,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }


def _surt_key(url: str) -> str:
    """Convert a URL to a SURT key so that pages from the same site sort together.

    For example, `https://www.example.org/a` becomes `org,example)/a`.
    """
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return ",".join(reversed(host.removeprefix("www.").split("."))) + f")/{path}"


def _read_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    members = {member.name: member for member in list_members(file)}
    indexes = [
        member
        for name, member in members.items()
        if name.startswith("indexes/") and name.endswith(_INDEX_SUFFIXES)
    ]
    if not indexes:
        raise ValueError("The package has no CDXJ index")
    for line in chain.from_iterable(_open_index(file, member) for member in indexes):
        if line.startswith(b"!") or not line.strip():
            continue
        entry = json.loads(line.split(b" ", 2)[2])
        archive = members[f"archive/{entry['filename']}"]
        offset = int(entry["offset"])
        length = int(entry["length"])
        if archive.method != STORED or offset + length > archive.size:
            raise ValueError(
                f"{archive.name} is compressed as a whole or shorter than its index"
            )
        yield {
            "url": entry.get("url"),
            "offset": archive.offset + offset,
            "length": length,
        }


def _open_index(file: pa.NativeFile, member: Member) -> io.BufferedIOBase:
    """Open an index as a stream of lines.

    Small indexes may be deflated, while large ones may be gzipped and stored.
    """
    stream = file.get_stream(member.offset, member.size)
    if member.method == DEFLATED:
        stream = pa.BufferReader(
            zlib.decompress(stream.read(member.size), -zlib.MAX_WBITS)
        )
    reader = io.BufferedReader(stream, _READ_BYTES)
    return gzip.GzipFile(fileobj=reader) if member.name.endswith(".gz") else reader
