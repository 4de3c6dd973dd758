"""Paths on any file system that Spark can access."""

from __future__ import annotations

import json
import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class SharedPath:
    """A file or folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    @cached_property
    def _path(self) -> Any:
        return self._hadoop_class("fs.Path")(self._location)

    @cached_property
    def _fs(self) -> Any:
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _hadoop_class(self, name: str) -> Any:
        return getattr(self.spark.sparkContext._jvm, f"org.apache.hadoop.{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._location.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, in a form that tasks can open with ``pyarrow.fs``."""
        return (
            self._fs.makeQualified(self._path)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder. The path must exist."""
        return self._fs.getFileStatus(self._path).isDirectory()

    def children(self) -> list[SharedPath]:
        """List the folder's entries sorted by name, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def fingerprint(self) -> dict[str, Any]:
        """Return file metadata that changes when the data at this path is overwritten or appended to."""
        summary = self._fs.getContentSummary(self._path)
        return {
            "path": self._fs.makeQualified(self._path).toString(),
            "files": summary.getFileCount(),
            "bytes": summary.getLength(),
            "modified": self._fs.getFileStatus(self._path).getModificationTime(),
        }

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file. Fails if the file already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(content)

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_bytes())

    def write_json(self, value: Any) -> None:
        """Create a small JSON file."""
        self.write_bytes(json.dumps(value, ensure_ascii=False, indent=1).encode())

    def write_joined(self, parts: Sequence[SharedPath]) -> None:
        """Concatenate ``parts`` into a new file. They must be scratch files in one folder and may be deleted.

        File systems with native concat, such as HDFS, copy no data. On all others, a single
        executor task streams the parts through a fixed-size buffer.
        """
        sizes = [part.fingerprint()["bytes"] for part in parts]
        if self._can_splice():
            # Some file systems append to the target and others overwrite it, so start with an empty file.
            (merged_path := SharedPath(self.spark, f"{parts[0]}-joined")).write_bytes(
                b""
            )
            non_empty = [part._path for part, size in zip(parts, sizes) if size]
            sources = self.spark.sparkContext._gateway.new_array(
                self._hadoop_class("fs.Path"), len(non_empty)
            )
            sources[:] = non_empty
            self._fs.concat(merged_path._path, sources)
        else:
            suffix = _concat_on_executor(self.spark, [part.uri for part in parts])
            merged_path = SharedPath(self.spark, f"{parts[0]}{suffix}")
        if merged_path.fingerprint()["bytes"] != sum(sizes) or not self._fs.rename(
            merged_path._path, self._path
        ):
            raise OSError(f"could not join the parts of {self}")

    def _can_splice(self) -> bool:
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def session_folder(self) -> SharedPath:
        """Create a unique subfolder that is deleted when the Spark application exits."""
        folder = self / f"shelfcast-{uuid.uuid4().hex}"
        folder._fs.mkdirs(folder._path)
        folder._fs.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def workspace(self, hidden: bool = True) -> Iterator[SharedPath]:
        """Yield a temporary sibling path and delete it recursively on exit."""
        parent = SharedPath(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )
        temp_path = parent / f"{'.' * hidden}{self.name}-{uuid.uuid4().hex}"
        try:
            yield temp_path
        finally:
            temp_path._fs.delete(temp_path._path, True)

    @contextmanager
    def staged(self) -> Iterator[SharedPath]:
        """Yield a hidden staging path, then commit it to this path with a single rename.

        Readers never see partial output, even if the run is interrupted.
        """
        with self.workspace() as staging_path:
            yield staging_path
            if self.exists():
                raise FileExistsError(f"{self} exists already and is not replaced")
            if not self._fs.rename(staging_path._path, self._path):
                raise OSError(f"could not move {staging_path} to {self}")


def _concat_on_executor(spark: SparkSession, uris: list[str]) -> str:
    """Concatenate files into a new one named after the first plus a unique suffix, and return the suffix.

    Each attempt writes its own file, so task retries are safe.
    """

    def concat_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffix = f"-{uuid.uuid4().hex}"
        fs, target = FileSystem.from_uri(uris[0] + suffix)
        with fs.open_output_stream(target) as output_stream:
            for uri in uris:
                with fs.open_input_stream(FileSystem.from_uri(uri)[1]) as input_stream:
                    shutil.copyfileobj(input_stream, output_stream, _COPY_BUFFER_BYTES)
        yield pa.record_batch({"ending": [suffix]})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(concat_files, "ending string")
        .collect()[0]
        .ending
    )
