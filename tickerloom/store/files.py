"""Access to small metadata files through the same Hadoop file systems that Spark uses."""

import uuid
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and fully qualified path for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._fs, self._root = hadoop_path(spark, location)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which does not depend on the default file system."""
        return self._root.toString()

    def create(self) -> Self:
        self._fs.mkdirs(self._root)
        return self

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._root).getLength()

    def is_empty(self) -> bool:
        return not (self.exists() and self._fs.listStatusIterator(self._root).hasNext())

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file or folder, raising FileExistsError if the target exists."""
        target = self._path(new_name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self.location}/{new_name}")
        if not self._fs.rename(self._path(old_name), target):
            raise OSError(
                f"Could not rename {old_name} to {new_name} in {self.location}"
            )

    def _path(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}")
