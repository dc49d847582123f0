"""Minimal file operations for tables, on any file system that Spark supports."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


def plain_uri(listed: str) -> str:
    """Normalize a URI from a Spark file listing to the `HadoopDirectory.uri` format, which readers accept."""
    return unquote(listed).replace(":///", ":/", 1)


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem for its URI. Names are relative to the directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(self._new_path(path))
        self.uri = self._root.toString()

    def _at(self, name: str):
        return self._new_path(self._root, name)

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._fs.exists(self._at(name))

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        entries = self._fs.listStatus(self._root) if self._fs.exists(self._root) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def written_at(self, name: str) -> float:
        """Return the file's modification time in Unix seconds."""
        return self._fs.getFileStatus(self._at(name)).getModificationTime() / 1000

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._at(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name} was written by someone else")

    def new_subfolder(self, parent: str) -> "NewFolder":
        """Return a handle to a unique, unused directory under `parent`."""
        return NewFolder(self._fs, self._at(f"{parent}/{uuid.uuid4().hex}"))


class NewFolder:
    """A randomly named directory owned by this run. A run may only delete directories it owns."""

    def __init__(self, fs, path):
        self._fs, self._path = fs, path
        self.uri = path.toString()
        self.chosen_at = time.time()

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)

    def discard_all_but(
        self, retained_paths: set[str], ancestor_paths: set[str]
    ) -> int:
        """Delete everything here except `retained_paths` and their `ancestor_paths`. Return the bytes freed."""
        if self.uri in retained_paths or not self._fs.exists(self._path):
            return 0
        if self.uri in ancestor_paths:
            children = (
                NewFolder(self._fs, entry.getPath())
                for entry in self._fs.listStatus(self._path)
            )
            return sum(
                child.discard_all_but(retained_paths, ancestor_paths)
                for child in children
            )
        size = self._fs.getContentSummary(self._path).getLength()
        self.discard()
        return size

    @contextmanager
    def discarded_on_error(self) -> Iterator[None]:
        """Delete the directory if the block raises."""
        try:
            yield
        except Exception:
            self.discard()
            raise
