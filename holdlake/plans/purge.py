"""Purge old batches from the store after a verified backup, and restore them from backups."""

import logging
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.errors import (
    ConcurrentWriteError,
    IncompleteOutputError,
    InvalidArgumentError,
)
from holdlake.functions.days import parse_day
from holdlake.lake import Lake
from holdlake.operators.filters import split_at_milestone
from holdlake.operators.parsing import (
    filter_valid_lines,
    check_backup,
    parse_backup,
    rejected,
)
from holdlake.plans.load import insert_or_ignore
from holdlake.sources.delimited import (
    backup_name,
    export_delimited,
    scan_backups,
    scan_dump,
)
from holdlake.sources.editions import CommitLog
from holdlake.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

# Line precedence for deduplicating keys that appear in several backups.
BACKUP_ORDER = ("backup_name", "line_text")


def parse_milestone(typed: str | int) -> int:
    """Parse a user-entered cutoff date such as ``2016-01-01`` into a yyyymmdd integer.

    It must be a valid calendar date, since a typo like 99999999 would expire the whole store.
    """
    digits = re.sub("[^0-9]", "", str(typed))
    if len(digits) != 8:
        raise InvalidArgumentError(
            f"{typed!r} does not hold the eight digits of a yyyymmdd day"
        )
    parse_day(int(digits))
    return int(digits)


def count_purgeable(holds_df: DataFrame, cutoff_day: int) -> DataFrame:
    """Return one row counting ``expired_rows`` and ``expired_batches`` through ``cutoff_day``."""
    expired_df, _ = split_at_milestone(holds_df, cutoff_day)
    return expired_df.agg(
        F.count("*").alias("expired_rows"),
        F.countDistinct("date_inserted").alias("expired_batches"),
    )


def purge(lake: Lake, cutoff: str | int, *, confirmed: bool = False) -> int:
    """Back up and delete batches up to and including ``cutoff``; return the purged row count.

    This is a no-op unless ``confirmed`` is set and there are expired rows. Each run writes its
    own backup, so an interrupted purge can be completed by rerunning it.
    """
    cutoff_day = parse_milestone(cutoff)

    def is_expired(batch: int) -> bool:
        return batch <= cutoff_day

    expired_df = lake.store.read(is_expired)
    row_count, batch_count = count_purgeable(expired_df, cutoff_day).first()
    if not confirmed or not row_count:
        log.info(
            "purged nothing; %d rows in %d batches are dated up to %d",
            row_count,
            batch_count,
            cutoff_day,
        )
        return 0
    backup_path = back_up(expired_df, row_count, lake.backups, cutoff_day)
    if set(lake.store.read(is_expired).inputFiles()) != set(expired_df.inputFiles()):
        raise ConcurrentWriteError(
            "old batches were loaded during the backup; nothing was deleted"
        )
    lake.store.delete_through(cutoff_day)
    log.info(
        "purged %d rows in %d batches; their backup is %s",
        row_count,
        batch_count,
        backup_path,
    )
    return row_count


def back_up(
    expired_df: DataFrame, expected_count: int, backup_dir: str, cutoff_day: int
) -> str:
    """Write a new text backup, verify that every row can be read back, and return its path."""
    spark = expired_df.sparkSession
    with CommitLog(spark, backup_dir).new(str(cutoff_day)) as commit_dir:
        backup_path = f"{commit_dir}/{backup_name(cutoff_day)}"
        export_delimited(expired_df, backup_path)
        valid_count = filter_valid_lines(
            check_backup(scan_dump(spark, backup_path))
        ).count()
        if valid_count != expected_count:
            raise IncompleteOutputError(
                f"{backup_path} holds {valid_count} of {expected_count} rows; nothing was deleted"
            )
    return backup_path


def restore_backups(lake: Lake) -> DataFrame:
    """Undo purges by inserting backed-up rows missing from the store, and return those rows.

    Malformed lines are written to ``lake.backup_rejects`` with the name of their backup.
    """
    return _restore(lake, scan_backups(lake.spark, lake.backups))


def import_dump(lake: Lake, path: str) -> DataFrame:
    """Import a pipe-delimited dump of any holds table from ``path``, as ``restore_backups`` does.

    Use this to migrate historical data from a database into the store.
    """
    if not FileSystem(lake.spark, path).exists(path):
        raise InvalidArgumentError(f"there is no dump at {path}")
    return _restore(
        lake, scan_dump(lake.spark, path).withColumn("backup_name", F.lit(path))
    )


def _restore(lake: Lake, lines_df: DataFrame) -> DataFrame:
    lake.store.require()
    lake.backup_rejects.replace(rejected(check_backup(lines_df)))
    return insert_or_ignore(lake.store, parse_backup(lines_df), BACKUP_ORDER).drop(
        "origin"
    )
