"""Paths on any Hadoop-compatible file system. Used for metadata only; Spark tasks read and write the data."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    """A data file's name, URL-encoded name (as in Spark's ``_metadata.file_name``) and size in bytes."""

    name: str
    encoded_name: str
    size: int


class SharedPath:
    """A file or directory, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(
            self.spark, self._system.makeQualified(self._path).getParent().toString()
        )

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark's readers treat every path as a glob."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self._text)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's non-hidden entries, or an empty list if it does not exist."""
        return [entry.name for entry in self.entries()] if self.is_folder() else []

    def entries(self) -> list[FileInfo]:
        """List this directory's non-hidden entries (or just this file) in natural sort order."""
        file_infos = []
        for status in self._system.listStatus(self._path):
            path = status.getPath()
            name = path.getName()
            if not name.startswith(("_", ".")):
                file_infos.append(
                    FileInfo(
                        name,
                        path.toUri().getRawPath().rpartition("/")[2],
                        status.getLen(),
                    )
                )
        return sorted(
            file_infos,
            key=lambda entry: re.sub(
                r"\d+", lambda match: match[0].zfill(20), entry.name
            ),
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(str(target))
        target.parent.make_folder()
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_bytes(self) -> bytes:
        """Read a small file fully into memory."""
        return b"".join(self._read_chunks())

    def read_lines(self) -> Iterator[bytes]:
        """Lazily yield the file's lines, including line endings."""
        partial_line = b""
        with closing(self._read_chunks()) as chunks:
            for chunk in chunks:
                *lines, partial_line = (partial_line + chunk).split(b"\n")
                yield from (line + b"\n" for line in lines)
        yield partial_line

    def _read_chunks(self) -> Iterator[bytes]:
        with closing(self._system.open(self._path)) as stream:
            while chunk := stream.readNBytes(1 << 16):
                yield bytes(chunk)

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self.parent / f"_draft-{uuid4().hex}"
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)


class ScratchFolder(SharedPath):
    """A uniquely named temporary directory. These are the only paths that the library ever deletes."""

    def __init__(self, parent: SharedPath, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid4().hex}")

    def discard(self) -> None:
        self._system.delete(self._path, True)

    def discard_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
