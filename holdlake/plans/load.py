"""Load activity files into the hold store.

Rows are keyed by position: the date in the file name and the line number. Stored rows are
immutable, so loads are idempotent and can be restarted at any point. This also means a rejected
line must be fixed *in place*. Editing an already loaded line has no effect, and inserting a line
shifts the keys of all subsequent lines.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.lake import Lake
from holdlake.operators.keys import (
    collect_batch_dates,
    enforce_not_null,
    count_files_per_batch,
    has_required_columns,
    get_rows_to_insert,
)
from holdlake.operators.parsing import (
    apply_code_widths,
    load_status,
    rejected,
    parse_valid_lines,
)
from holdlake.schema import PAYLOAD_COLUMNS
from holdlake.scratch import checkpoint
from holdlake.sources.frames import create_local_df
from holdlake.sources.landing import Delivery, IngestBatch
from holdlake.sources.store import HoldStore

log = logging.getLogger(__name__)

# File precedence for deduplicating keys when several files share a batch date.
NAME_ORDER = ("file_name", "modified_at", "file_id")
ARRIVAL_ORDER = ("modified_at", "file_name", "file_id")


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: one ``summary`` row per file, and the ``added`` rows with their file ID."""

    summary: DataFrame
    added: DataFrame
    files: int
    failed_files: int
    inserted: int


def insert_or_ignore(
    store: HoldStore,
    df: DataFrame,
    order_by: Sequence[str] = PAYLOAD_COLUMNS,
    batches: Collection[int] | None = None,
    unique_in: Collection[int] = (),
) -> DataFrame:
    """Append the rows that satisfy all constraints and read them back with their ``origin``.

    Only stored batches that also appear in ``df`` are read; pass ``batches`` to avoid the scan
    that finds them. ``unique_in`` lists batches in which ``df`` has no duplicate keys. Those not
    yet in the store, as is typical for a nightly batch, skip the deduplication shuffle.
    """
    affected_batches = collect_batch_dates(df) if batches is None else batches
    existing_df = store.read(lambda batch: batch in affected_batches)
    new_unique_batches = (
        sorted(set(unique_in).difference(store.batches())) if unique_in else []
    )
    can_skip_dedup = F.col("date_inserted").isin(new_unique_batches)
    conflict_free_df, _ = enforce_not_null(df.filter(can_skip_dedup))
    deduplicated_df = get_rows_to_insert(
        df.filter(~can_skip_dedup), existing_df, order_by
    )
    return store.appended(
        store.append(deduplicated_df.union(conflict_free_df)), affected_batches
    )


def insert_typed(store: HoldStore, df: DataFrame) -> DataFrame:
    """Insert typed rows and return the input, rejected, ignored and inserted counts per batch."""
    input_counts_df = checkpoint(
        df.groupBy("date_inserted").agg(
            F.count("*").alias("offered"),
            F.count_if(~has_required_columns()).alias("rejected"),
        )
    )
    inserted_df = insert_or_ignore(
        store, df, batches=collect_batch_dates(input_counts_df)
    )
    inserted_counts_df = inserted_df.groupBy("date_inserted").agg(
        F.count("*").alias("inserted")
    )
    counts_df = input_counts_df.join(
        inserted_counts_df, "date_inserted", "left"
    ).fillna(0, ["inserted"])
    return counts_df.select(
        "date_inserted",
        "offered",
        "rejected",
        (F.col("offered") - F.col("rejected") - F.col("inserted")).alias("ignored"),
        "inserted",
    )


def build_load_summary(
    files_df: DataFrame,
    splits_df: DataFrame,
    inserted_df: DataFrame,
    rejected_df: DataFrame,
) -> DataFrame:
    """Return line counts by outcome and ``load_status`` for each file, including empty files."""
    metrics_df = splits_df.unionByName(
        inserted_df.select("file_id", F.lit(1).alias("inserted")), True
    )
    metrics_df = metrics_df.unionByName(
        rejected_df.select("file_id", F.lit(1).alias("rejected")), True
    )
    count_cols = ["line_count", "inserted", "rejected"]
    counts_df = metrics_df.groupBy("file_id").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    return (
        files_df.join(counts_df, "file_id", "left")
        .fillna(0, count_cols)
        .select(
            *files_df.columns,
            "line_count",
            "inserted",
            (F.col("line_count") - F.col("inserted") - F.col("rejected")).alias(
                "ignored"
            ),
            "rejected",
            load_status(F.col("rejected")).alias("load_status"),
        )
    )


def load_lines(
    lake: Lake, ingest_batch: IngestBatch, order_by: Sequence[str] = NAME_ORDER
) -> LoadResult:
    """Load valid lines, quarantine invalid ones, and mark unreadable files as failed."""
    lake.store.require()
    files_df = lake.landing.describe(ingest_batch.deliveries)
    rejected_df = lake.quarantine.append(rejected(ingest_batch.lines))

    valid_df = apply_code_widths(
        parse_valid_lines(ingest_batch.lines), lake.store.full_codes
    )
    valid_df = valid_df.withColumn("origin", F.col("file_id"))
    files_per_batch = count_files_per_batch(files_df)
    single_file_batches = [
        batch for batch, count in files_per_batch.items() if count == 1
    ]
    inserted_df = insert_or_ignore(
        lake.store, valid_df, order_by, files_per_batch, unique_in=single_file_batches
    )
    inserted_df = inserted_df.withColumnRenamed("origin", "file_id")

    summary_df = build_load_summary(
        files_df, ingest_batch.splits, inserted_df, rejected_df
    )
    summary_rows = summary_df.collect()
    unreadable_rows = [
        (*delivery, 0, 0, 0, 0, "failed") for delivery in ingest_batch.unreadable
    ]
    result = LoadResult(
        summary=create_local_df(
            lake.spark, summary_rows + unreadable_rows, summary_df.schema
        ),
        added=inserted_df,
        files=len(summary_rows) + len(unreadable_rows),
        failed_files=sum(row.rejected > 0 for row in summary_rows)
        + len(unreadable_rows),
        inserted=sum(row.inserted for row in summary_rows),
    )
    for delivery in ingest_batch.unreadable:
        log.warning("could not read %s", delivery.file_id)
    log.info(
        "loaded %d rows; %d of %d files failed",
        result.inserted,
        result.failed_files,
        result.files,
    )
    return result


def load_activity(
    lake: Lake, deliveries: Sequence[Delivery] | None = None
) -> LoadResult:
    """Load the given landing files (all by default)."""
    lake.store.require()
    to_load = lake.landing.deliveries() if deliveries is None else deliveries
    return load_lines(lake, lake.landing.take(to_load))
