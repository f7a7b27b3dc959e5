"""Exceptions raised by holdlake jobs."""


class HoldlakeError(Exception):
    """Base error for a job that fails a precondition or cannot verify its output."""


class MissingTableError(HoldlakeError):
    """A required table does not exist."""


class SchemaMismatchError(HoldlakeError):
    """A stored table does not match the schema that this version of the library expects."""


class InvalidArgumentError(HoldlakeError, ValueError):
    """A user-supplied date, range, label or folder is invalid."""


class IncompleteOutputError(HoldlakeError):
    """A report or backup failed read-back verification."""


class ConcurrentWriteError(HoldlakeError):
    """Another job changed the same table while this one was writing."""
