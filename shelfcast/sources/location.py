"""Paths on any file system available to the Spark session: local disk, HDFS or an object store."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed through the Hadoop FileSystem API. Row-level I/O is left to Spark."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path)

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.path.rstrip('/')}/{name}")
        # A child is on the same file system, so reuse the handle to avoid a JVM round trip.
        child.file_system = self.file_system
        return child

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The absolute path, including scheme and host."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    @property
    def path_in_file_system(self) -> str:
        """The absolute path, excluding scheme and host."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().getPath()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def child_names(self) -> list[str]:
        """List the entry names in this folder, or return an empty list if it doesn't exist."""
        statuses = (
            self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        )
        return [status.getPath().getName() for status in statuses]

    def data_files(self) -> list[Location]:
        """List this file, or the files directly in this folder, excluding empty and hidden files."""
        statuses = (
            status
            for status in self.file_system.listStatus(self.hadoop_path)
            if status.isFile()
        )
        files = (
            Location(self.spark, status.getPath().toString())
            for status in statuses
            if status.getLen()
        )
        return [file for file in files if not file.name.startswith(("_", "."))]

    def signature(self) -> str:
        """Return a fingerprint that changes when the data is overwritten or appended to. Reads only metadata."""
        summary = self.file_system.getContentSummary(self.hadoop_path)
        modified_at = self.file_system.getFileStatus(
            self.hadoop_path
        ).getModificationTime()
        return f"{self.path}: {summary.getFileCount()} files, {summary.getLength()} bytes, at {modified_at}"

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self) -> str:
        """Read the first line of this UTF-8 file, decompressing it if needed."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self.file_system.getConf()).getCodec(self.hadoop_path)
        stream = self.file_system.open(self.hadoop_path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            return self._java("java.io.BufferedReader")(reader).readLine() or ""
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Encode ``text`` as UTF-8 and write it with ``write_bytes``."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a new small file."""
        with self._creating() as stream:
            stream.write(content)

    def write_joined(self, parts: Iterable[Location]) -> None:
        """Atomically create a file of any size by concatenating ``parts``, streamed through a small buffer."""
        with self._creating() as stream:
            for part in parts:
                input_stream = part.file_system.open(part.hadoop_path)
                try:
                    input_stream.transferTo(stream)
                finally:
                    input_stream.close()

    @contextmanager
    def _creating(self) -> Iterator:
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex[:8]}.draft")
        stream = temp_file.file_system.create(temp_file.hadoop_path, False)
        try:
            yield stream
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not already exist."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            if target.exists():
                raise FileExistsError(f"{target} already exists")
            raise OSError(f"could not rename {self} to {target}")
