"""Immutable output directories with atomic commits.

No job overwrites or deletes an earlier run's output. Each write goes to a new numbered directory,
a *commit*, which becomes visible only once its marker file exists. Writes are therefore atomic for
readers, even on object stores, and a failed job leaves the last successful result in place.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from holdlake.errors import (
    ConcurrentWriteError,
    InvalidArgumentError,
    MissingTableError,
)
from holdlake.sources.filesystem import FileSystem

_COMMIT_MARKER_DIR = "_finished"
_COMMIT_NAME_PATTERN = re.compile(r"([0-9]{8,})-[0-9a-f]{12}-(.+)")


class Commit(NamedTuple):
    """A completed write. Its label identifies the operation so that retries can be detected."""

    number: int
    label: str
    path: str


def is_commit_name(name: str) -> bool:
    """Return whether a directory name matches the commit pattern, whether or not it was committed."""
    return bool(_COMMIT_NAME_PATTERN.fullmatch(name))


class CommitLog:
    """The commits under one root directory. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._fs = FileSystem(spark, root)

    def finished(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        markers = filter(
            None,
            map(
                _COMMIT_NAME_PATTERN.fullmatch,
                self._fs.names(f"{self.root}/{_COMMIT_MARKER_DIR}"),
            ),
        )
        return sorted(
            Commit(int(match[1]), match[2], f"{self.root}/{match[0]}")
            for match in markers
        )

    def latest(self) -> Commit:
        """Return the latest commit, which supersedes all earlier ones."""
        commits = self.finished()
        if not commits:
            raise MissingTableError(f"nothing has been written to {self.root}")
        return commits[-1]

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self.finished())

    def folders_before(self, commit: Commit) -> list[str]:
        """Return the remaining directories of writes before ``commit``, including uncommitted ones."""
        matches = filter(
            None, map(_COMMIT_NAME_PATTERN.fullmatch, self._fs.names(self.root))
        )
        return [
            f"{self.root}/{match[0]}"
            for match in matches
            if int(match[1]) < commit.number
        ]

    @contextmanager
    def new(self, label: str) -> Iterator[str]:
        """Yield a unique output path and commit it if the block succeeds."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise InvalidArgumentError(f"{label!r} cannot be part of a folder name")
        number = self._next_number()
        name = f"{number:08d}-{uuid.uuid4().hex[:12]}-{label}"
        yield f"{self.root}/{name}"
        if self._next_number() != number:
            raise ConcurrentWriteError(
                f"another job wrote to {self.root}; run this one again"
            )
        self._fs.touch(f"{self.root}/{_COMMIT_MARKER_DIR}/{name}")

    def _next_number(self) -> int:
        return max((commit.number for commit in self.finished()), default=0) + 1
