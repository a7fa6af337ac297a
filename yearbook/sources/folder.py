"""Folder operations on any Hadoop-compatible file system, such as ``s3a://`` or ``hdfs://``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Folder:
    """Handles directory listings and small control files. Table data I/O runs only on executors."""

    spark: SparkSession = field(repr=False)
    uri: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    def _resolve(self, name: str | None = None):
        hadoop_path_cls = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        path = hadoop_path_cls((self / name).uri if name else self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def size_bytes(self) -> int:
        """Return the total size of all files at or under this path, or 0 if it does not exist."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def partitions(self, column: str) -> dict[str, Folder]:
        """Return the ``column=VALUE`` partition folders, keyed by partition value."""
        prefix = f"{column}="
        return {
            n.removeprefix(prefix): self / n
            for n in self.names()
            if n.startswith(prefix)
        }

    def listing_label(self, pattern: str) -> str | None:
        """Return a glob's first name in sort order and its match count, fetching no other names."""
        fs, path = self._resolve(pattern)
        entries = fs.globStatus(path)
        return f"{entries[0].getPath().getName()}/{len(entries)}" if entries else None

    def temporary_child(self, name: str) -> Folder:
        """Create a subfolder that is deleted when the application exits."""
        fs, path = self._resolve(name)
        if fs.exists(path) or not fs.mkdirs(path):
            raise FileExistsError(f"cannot make a new folder at {self / name}")
        fs.deleteOnExit(path)
        return self / name

    @contextmanager
    def working_child(self, name: str) -> Iterator[Folder]:
        """Create a subfolder that is deleted when the ``with`` block exits."""
        child = self.temporary_child(name)
        try:
            yield child
        finally:
            fs, path = self._resolve(name)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.uri)

    def read_text(self, name: str) -> str:
        fs, path = self._resolve(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, without overwriting an existing file."""
        fs, path = self._resolve(name)
        _, temp_path = self._resolve(f".{name}.{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self / name} was already written")
