"""BSON dumps: files of concatenated documents that a document database can restore."""

import hashlib
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.execution import materialize
from tickerloom.functions.bson import (
    encode_documents,
    read_first_string,
    split_documents,
)
from tickerloom.functions.files import open_file_system
from tickerloom.store.files import Folder

# Maximum document size that the database accepts.
MAX_DOCUMENT_BYTES = 16 << 20

_METADATA_SCHEMA = pa.schema(
    {
        "file_uri": pa.string(),
        "doc_key": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_METADATA_BATCH_SIZE = 10_000


def write_dump(
    df: DataFrame, folder: str, max_bytes: int = MAX_DOCUMENT_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Write rows as BSON documents to a new folder, one file per partition and without a shuffle.

    Each task writes a hidden temporary file and then renames it after its partition, so failed or
    retried tasks never duplicate documents in the `.bson` files. The first column is the key.

    Returns:
        The `file_uri` and `size_bytes` of the written files; and the `doc_key`, `size_bytes` and
        `sha256` of the documents skipped for exceeding `max_bytes`.
    """
    target = Folder(df.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already")
    uri = target.create().uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_file_system(uri)
        file_name = f"part-{TaskContext.get().partitionId():05d}.bson"
        records = []
        temp_path = f"{base_path}/.draft-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            for batch in batches:
                documents = encode_documents(batch.to_struct_array())
                is_within_limit = pc.less_equal(pc.binary_length(documents), max_bytes)
                stream.write(b"".join(documents.filter(is_within_limit).to_pylist()))
                records += map(
                    _get_document_metadata,
                    documents.filter(pc.invert(is_within_limit)).to_pylist(),
                )
            records.append(
                {"file_uri": f"{uri}/{file_name}", "size_bytes": stream.tell()}
            )
        file_system.move(temp_path, f"{base_path}/{file_name}")
        yield pa.RecordBatch.from_pylist(records, _METADATA_SCHEMA)

    metadata = materialize(
        df.mapInArrow(write_partition, from_arrow_schema(_METADATA_SCHEMA))
    )
    files = metadata.dropna(subset="file_uri").select("file_uri", "size_bytes")
    return files, metadata.where("file_uri IS NULL").drop("file_uri")


def describe_dump(files: DataFrame) -> DataFrame:
    """Read the file at each `file_uri` and return every document's key, size and digest."""

    def iter_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for uri in (uri for batch in batches for uri in batch["file_uri"].to_pylist()):
            file_system, path = open_file_system(uri)
            with file_system.open_input_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                for document in split_documents(stream):
                    yield _get_document_metadata(document) | {"file_uri": uri}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = iter_metadata(batches)
        while chunk := list(islice(records, _METADATA_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk, _METADATA_SCHEMA)

    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    repartitioned = files.select("file_uri").repartition(num_partitions, "file_uri")
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(_METADATA_SCHEMA))


def _get_document_metadata(document: bytes) -> dict:
    digest = hashlib.sha256(document).hexdigest()
    return {
        "doc_key": read_first_string(document),
        "size_bytes": len(document),
        "sha256": digest,
    }
