"""Small-file operations on any file system available through the cluster's Hadoop configuration."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A folder on a local, HDFS or object-store file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified_path = self._hadoop_path(str(path))
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(unqualified_path)
        self.path: str = self._root.toString()

    def resolve(self, name: str) -> str:
        """Return the full path of ``name``, resolving relative names against this folder."""
        return self._child(name).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def is_file(self, name: str = ".") -> bool:
        return self._fs.getFileStatus(self._child(name)).isFile()

    def names(self, name: str = ".") -> list[str]:
        """Return the sorted names of the entries in the subfolder ``name``."""
        return sorted(status.getPath().getName() for status in self._list(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Write a file atomically via a temporary file; an existing file is never overwritten."""
        temp_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the target already exists."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(target.toString())

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def _list(self, name: str):
        return self._fs.listStatus(self._child(name)) if self.exists(name) else []


class UniqueFolder(Folder):
    """A new, uniquely named folder. It holds no other data, so its creator can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/kinsift-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._root, True)


def read_parquet(
    spark: SparkSession, schema: StructType | None, *paths: str, **options: bool
) -> DataFrame:
    """Read Parquet paths without glob expansion; passing ``schema`` avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.options(**options).parquet(*map(without_wildcards, paths))


def without_wildcards(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def build_glob_pattern(paths: Sequence[str]) -> str | None:
    """Return a glob matching exactly these full paths, or None if they span several file systems."""
    fs_uri, *other_fs_uris = {re.match(r"[^/]*(//[^/]*)?", path)[0] for path in paths}
    if len(paths) == 1:
        return without_wildcards(paths[0])
    # Escape twice: Hadoop strips one level of backslashes when it expands brace alternatives.
    relative_paths = (without_wildcards(path[len(fs_uri) + 1 :]) for path in paths)
    alternatives = ",".join(
        re.sub(r"([\\{},])", r"\\\1", path) for path in relative_paths
    )
    return None if other_fs_uris else f"{fs_uri}/{{{alternatives}}}"
