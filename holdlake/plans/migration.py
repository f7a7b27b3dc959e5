"""Backfill full-length codes for stored holds from their raw source files.

Truncation can map distinct branches or item types to one code. The raw lines keep the full values.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdlake.errors import InvalidArgumentError
from holdlake.functions.text import is_activity_file
from holdlake.operators.keys import (
    collect_batch_dates,
    count_files_per_batch,
    filter_batches,
)
from holdlake.operators.parsing import truncate_codes, parse_activity
from holdlake.plans.archive import ARCHIVE_ORDER, get_archived_batch_dates
from holdlake.schema import CODE_WIDTHS, HOLD_COLUMNS
from holdlake.sources.captured import filter_activity_files, number_activity_lines
from holdlake.sources.store import HoldStore


def with_full_codes(
    holds_df: DataFrame, archive_df: DataFrame, delivered_df: DataFrame
) -> DataFrame:
    """Restore each hold's codes from the first raw line that exactly matches it after truncation.

    Archived lines take precedence over delivered lines. ``code_source`` records the source used,
    or ``none`` for unmatched holds, which are left unchanged.
    """
    parsed_archive_df, parsed_delivered_df = (
        parse_activity(lines_df)
        .drop("line_text")
        .withColumn("code_source", F.lit(source))
        for lines_df, source in ((archive_df, "archive"), (delivered_df, "delivery"))
    )
    parsed_df = parsed_archive_df.unionByName(
        parsed_delivered_df, allowMissingColumns=True
    )
    # Partition the window by the join keys so deduplication and the join share one shuffle.
    window = Window.partitionBy(*HOLD_COLUMNS).orderBy(
        "code_source", *ARCHIVE_ORDER, "file_id"
    )
    deduplicated_df = (
        truncate_codes(parsed_df.withColumn("full", F.struct(*CODE_WIDTHS)))
        .select(
            *HOLD_COLUMNS,
            "full",
            "code_source",
            F.row_number().over(window).alias("place"),
        )
        .filter(F.col("place") == 1)
    )
    return (
        holds_df.join(deduplicated_df, list(HOLD_COLUMNS), "left")
        .withColumns(
            {name: F.coalesce(F.col("full")[name], name) for name in CODE_WIDTHS}
        )
        .select(
            *HOLD_COLUMNS, F.coalesce("code_source", F.lit("none")).alias("code_source")
        )
    )


def migrate_to_full_codes(
    holds_df: DataFrame,
    archive_df: DataFrame,
    files_df: DataFrame,
    lines_df: DataFrame,
    target: HoldStore,
) -> DataFrame:
    """Write all holds to a new store with full-length codes and read it back with ``code_source``.

    Batches without raw files skip the join.
    """
    if not target.create():
        raise InvalidArgumentError(f"there is a hold store at {target.path} already")
    target.keep_full_codes()
    archive_df = archive_df.filter(is_activity_file("file_name"))
    stored_batches = collect_batch_dates(holds_df)
    batches_with_files = stored_batches & {
        *get_archived_batch_dates(archive_df),
        *count_files_per_batch(filter_activity_files(files_df)),
    }
    backfilled_df = with_full_codes(
        filter_batches(holds_df, batches_with_files),
        archive_df,
        number_activity_lines(files_df, lines_df),
    )
    unchanged_df = filter_batches(
        holds_df, stored_batches - batches_with_files
    ).withColumn("code_source", F.lit("none"))
    commit = target.append(
        backfilled_df.unionByName(unchanged_df).withColumnRenamed(
            "code_source", "origin"
        )
    )
    return target.appended(commit, stored_batches).withColumnRenamed(
        "origin", "code_source"
    )
