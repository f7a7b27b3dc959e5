"""Directory operations on any file system that Spark supports. They do not transfer table data."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    modified_ms: int


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """A wrapper around the Hadoop file system for ``base_path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(base_path).getFileSystem(spark._jsc.hadoopConfiguration())
        if self._fs.getUri().getScheme() == "file":
            # Bypass checksum files, which make a local file unreadable after staff edit it manually.
            self._fs = self._fs.getRawFileSystem()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified, session-independent form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute form of ``path``."""
        return self._fs.makeQualified(self._path(path)).depth()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names in ``directory``, or an empty list if it does not exist."""
        return sorted(
            status.getPath().getName() for status in self._statuses(directory)
        )

    def entries(self, directory: str) -> list[DirectoryEntry]:
        """Return the entries in ``directory`` that Spark does not treat as hidden, sorted by name."""
        visible_entries = []
        for status in self._statuses(directory):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                visible_entries.append(
                    DirectoryEntry(
                        name, status.isDirectory(), status.getModificationTime()
                    )
                )
        return sorted(visible_entries)

    def files_below(self, directory: str) -> dict[str, int]:
        """Recursively map each non-hidden file path under ``directory`` to its modification time."""
        mtimes = {}
        for entry in self.entries(directory):
            path = f"{directory}/{entry.name}"
            mtimes |= (
                self.files_below(path) if entry.is_folder else {path: entry.modified_ms}
            )
        return mtimes

    def can_read(self, path: str) -> bool:
        """Check that a file, or every file under a directory, is readable by reading its first byte."""
        try:
            is_dir = self._fs.getFileStatus(self._path(path)).isDirectory()
            for file in self.files_below(path) if is_dir else [path]:
                with closing(self._fs.open(self._path(file))) as stream:
                    stream.read()
        except Py4JJavaError:
            return False
        return True

    def modified_ms(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._fs.create(self._path(path), False).close()

    def write_note(self, path: str, content: str | bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)

    def read_note(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def set_modified(self, path: str, modified_ms: int) -> None:
        self._fs.setTimes(self._path(path), modified_ms, -1)

    def publish(self, staging_path: str, target_path: str) -> None:
        """Rename this run's staged output to ``target_path``, which must not exist."""
        destination = self._path(target_path)
        if self._fs.exists(destination):
            raise FileExistsError(target_path)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(staging_path), destination):
            raise OSError(f"could not rename {staging_path} to {target_path}")

    @contextmanager
    def working_folder(self, parent: str) -> Iterator[str]:
        """Yield a hidden temporary directory under ``parent`` and delete it on exit.

        This is the only place where the library deletes anything.
        """
        temp_dir = f"{parent}/_holdlake-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)

    def _statuses(self, directory: str) -> list:
        path = self._path(directory)
        return list(self._fs.listStatus(path)) if self._fs.exists(path) else []
