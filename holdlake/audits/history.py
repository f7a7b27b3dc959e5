"""Data quality, completeness and recoverability audits for the stored hold history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.functions.days import days_between, div, is_valid_day
from holdlake.functions.logic import any_of, sum_where
from holdlake.operators.keys import (
    collect_batch_dates,
    deduplicate_by_key,
    filter_batches,
    payload,
)
from holdlake.operators.ordering import with_previous_row
from holdlake.operators.parsing import check_backup, parse_backup
from holdlake.plans.archive import (
    ARCHIVE_ORDER,
    get_archived_batch_dates,
    parse_archived_rows,
)
from holdlake.plans.purge import BACKUP_ORDER
from holdlake.schema import CODE_WIDTHS, KEY_COLUMNS
from holdlake.scratch import materialize

_WORD_BITS = 64
_LINES_PER_BLOCK = 1 << 22


def quality_checks() -> dict[str, Column]:
    """Map each data quality check name to a predicate that is true for failing rows."""
    codes = [F.col("pickup_library"), F.col("inactive_reason"), F.col("item_type")]

    def fails(rule: Column) -> Column:
        return ~rule.eqNullSafe(True)

    def is_zero_or_valid_day(column: str) -> Column:
        return (F.col(column) == 0) | is_valid_day(column)

    valid_close_date = is_valid_day("date_inactive")
    valid_placed_date = is_valid_day("date_hold_placed")
    valid_optional_dates = is_zero_or_valid_day("date_notified") & is_zero_or_valid_day(
        "date_available"
    )
    closed_before_placed = F.col("date_inactive") < F.col("date_hold_placed")
    valid_flags = F.col("hold_type").isin("T", "C") & F.col("override_flag").isin(
        "Y", "N"
    )
    return {
        "missing_text": any_of(code.isNull() | (code == "") for code in codes),
        "padded_text": any_of(
            code.startswith(" ") | code.endswith(" ") for code in codes
        ),
        "bad_close_date": fails(valid_close_date),
        "bad_placed_date": fails(valid_placed_date),
        "bad_optional_date": fails(valid_optional_dates),
        "closed_before_placed": closed_before_placed
        & valid_close_date
        & valid_placed_date,
        "bad_code": fails(valid_flags),
        "bad_notices": fails(F.col("pickup_notices") >= 0),
    }


def count_failed_checks(holds: DataFrame) -> DataFrame:
    """Return failing and total row counts per batch and failed check, using a single scan."""
    checks = quality_checks()
    failure_counts = [
        F.count_if(predicate).alias(name) for name, predicate in checks.items()
    ]
    return (
        holds.groupBy("date_inserted")
        .agg(F.count("*").alias("batch_rows"), *failure_counts)
        .unpivot(
            ["date_inserted", "batch_rows"], list(checks), "check_name", "failed_rows"
        )
        .filter(F.col("failed_rows") > 0)
        .select("date_inserted", "check_name", "failed_rows", "batch_rows")
    )


def find_spelling_variants(holds: DataFrame) -> DataFrame:
    """Find codes that differ from a more common code only in case, padding or Unicode form.

    Reports compare strings exactly, so each variant ends up in a separate group.
    """
    code_structs = [
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("spelling"))
        for name in CODE_WIDTHS
    ]
    normalized_code = F.collate(F.trim("spelling"), "UNICODE_CI")
    frequency_window = Window.partitionBy("column_name", normalized_code).orderBy(
        F.desc("row_count"), "spelling"
    )
    return (
        holds.select("date_inserted", F.inline(F.array(*code_structs)))
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(
            F.count("*").alias("row_count"),
            F.max("date_inserted").alias("latest_batch"),
        )
        .withColumn("usual_spelling", F.first("spelling").over(frequency_window))
        .filter(F.col("spelling") != F.col("usual_spelling"))
        .select(
            "column_name", "spelling", "usual_spelling", "row_count", "latest_batch"
        )
    )


def find_line_number_gaps(
    holds: DataFrame, lines_per_block: int = _LINES_PER_BLOCK
) -> DataFrame:
    """Find ranges of missing line numbers before each batch's last stored line.

    Gaps are rejected lines that were never corrected. Line numbers are packed into 64-bit bitmaps
    before the shuffle, and only the boundaries of each run of set bits are sorted.
    """
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("line_id") % _WORD_BITS).cast("int")
    )
    bitmaps = (
        holds.filter(F.col("line_id") >= 1)
        .groupBy(
            "date_inserted", (div("line_id", _WORD_BITS) * _WORD_BITS).alias("base")
        )
        .agg(F.bit_or(bit_mask).alias("word"))
    )

    def get_boundary_lines(shifted_word: Column, full_word_boundary: int) -> Column:
        boundary_bits = F.col("word").bitwiseAND(F.bitwise_not(shifted_word))
        all_offsets = F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))
        offsets = F.when(F.col("word") == -1, F.lit([full_word_boundary])).otherwise(
            all_offsets
        )
        boundary_offsets = F.filter(
            offsets, lambda offset: F.getbit(boundary_bits, offset) == 1
        )
        return F.transform(boundary_offsets, lambda offset: F.col("base") + offset)

    range_bounds = F.arrays_zip(
        get_boundary_lines(F.shiftleft("word", 1), 0).alias("first_line"),
        get_boundary_lines(F.shiftrightunsigned("word", 1), _WORD_BITS - 1).alias(
            "last_line"
        ),
    )
    line_ranges = bitmaps.select("date_inserted", F.inline(range_bounds))
    block_id = div("last_line", lines_per_block)
    return (
        with_previous_row(line_ranges, ["date_inserted"], ["last_line"], block_id)
        .select(
            "date_inserted",
            (F.coalesce("previous.last_line", F.lit(0)) + 1).alias("gap_start"),
            (F.col("first_line") - 1).alias("gap_end"),
        )
        .withColumn("missing_lines", F.col("gap_end") - F.col("gap_start") + 1)
        .filter(F.col("missing_lines") > 0)
    )


def arrival_lags(holds: DataFrame) -> DataFrame:
    """Return hold counts and cumulative share by inactive reason and days from close to load."""
    reason_window = Window.partitionBy("inactive_reason")
    total = F.sum("hold_count")
    cumulative_share = total.over(reason_window.orderBy("lag_days")) / total.over(
        reason_window
    )
    return (
        holds.groupBy("inactive_reason", "date_inactive", "date_inserted")
        .count()
        .withColumn("lag_days", days_between("date_inactive", "date_inserted"))
        .filter(F.col("lag_days").isNotNull())
        .groupBy("inactive_reason", "lag_days")
        .agg(F.sum("count").alias("hold_count"))
        .withColumn("arrived_share", cumulative_share)
    )


def purge_impact(holds: DataFrame, cutoff_day: int) -> DataFrame:
    """Count the rows a purge would delete and retain per close year and inactive reason.

    Purges filter on batch date, whereas reports filter on close date.
    """
    close_year = F.when(
        is_valid_day("date_inactive"), div("date_inactive", 10_000).cast("int")
    )
    is_expired = F.col("date_inserted") <= cutoff_day
    return holds.groupBy(close_year.alias("close_year"), "inactive_reason").agg(
        F.count_if(is_expired).alias("lost_rows"),
        F.count_if(~is_expired).alias("kept_rows"),
        (F.count_if(is_expired) / F.count("*")).alias("lost_share"),
    )


def reconcile_archive(
    holds: DataFrame, archive: DataFrame, full_codes: bool = False
) -> DataFrame:
    """Compare each batch's stored rows with the rows the archive would restore.

    Payloads are read and joined only for archived batches; other batches are just counted.
    """
    restored = deduplicate_by_key(
        parse_archived_rows(archive, full_codes), ARCHIVE_ORDER
    )
    stored = filter_batches(holds, get_archived_batch_dates(archive))
    comparison_counts = (
        restored.select(*KEY_COLUMNS, payload().alias("archived"))
        .join(
            stored.select(*KEY_COLUMNS, payload().alias("stored")),
            list(KEY_COLUMNS),
            "left",
        )
        .groupBy("date_inserted")
        .agg(
            F.count_if(F.col("stored") == F.col("archived")).alias("equal_rows"),
            F.count_if(F.col("stored") != F.col("archived")).alias("differing_rows"),
            F.count_if(F.col("stored").isNull()).alias("archive_only"),
        )
    )
    batch_sizes = holds.groupBy("date_inserted").agg(F.count("*").alias("batch_rows"))
    unmatched_count = F.col("batch_rows") - F.col("equal_rows")
    return (
        batch_sizes.join(comparison_counts, "date_inserted", "full")
        .fillna(0)
        .select(
            "date_inserted",
            "equal_rows",
            "differing_rows",
            (unmatched_count - F.col("differing_rows")).alias("store_only"),
            "archive_only",
            (unmatched_count == 0).alias("restorable"),
        )
    )


def backup_health(backup_lines: DataFrame, holds: DataFrame) -> DataFrame:
    """Count each purge backup's lines by their outcome in a restore.

    Each line is unparseable, a duplicate within its backup, superseded by a higher-precedence
    backup line with the same key, skipped because its key is already stored, or restorable.
    """
    line_counts = materialize(
        backup_lines.groupBy(*BACKUP_ORDER).agg(F.count("*").alias("copies"))
    )
    checked_lines = check_backup(line_counts)
    parsed_rows = parse_backup(line_counts)
    stored_keys = filter_batches(holds, collect_batch_dates(parsed_rows)).select(
        *KEY_COLUMNS, F.lit(True).alias("back")
    )
    deduplicated_counts = (
        deduplicate_by_key(parsed_rows, BACKUP_ORDER)
        .join(stored_keys, list(KEY_COLUMNS), "left")
        .groupBy("backup_name")
        .agg(F.count("*").alias("winning"), F.count("back").alias("stored_lines"))
    )
    is_valid = F.col("reject_reason").isNull()
    totals = checked_lines.groupBy("backup_name").agg(
        F.sum("copies").alias("line_count"),
        sum_where(~is_valid, "copies").alias("unreadable_lines"),
        (sum_where(is_valid, "copies") - F.count_if(is_valid)).alias("repeated_lines"),
        F.count_if(is_valid).alias("different"),
    )
    return (
        totals.join(deduplicated_counts, "backup_name", "left")
        .fillna(0)
        .select(
            "backup_name",
            "line_count",
            "unreadable_lines",
            "repeated_lines",
            (F.col("different") - F.col("winning")).alias("outranked_lines"),
            "stored_lines",
            (F.col("winning") - F.col("stored_lines")).alias("restorable_lines"),
        )
    )
