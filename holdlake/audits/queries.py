"""Predefined audit queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake import defaults
from holdlake.audits import checkouts, deliveries, history, repeats
from holdlake.functions.days import DayRange
from holdlake.lake import Lake
from holdlake.operators.parsing import check_activity, rejected
from holdlake.sources.captured import number_activity_lines
from holdlake.sources.tables import Tables


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending lines that a load would reject, as they appear in the quarantine table."""
    tables = Tables(spark, data_dir)
    quarantine = Lake.trial(spark).quarantine
    lines = number_activity_lines(tables.activity_files, tables.activity_lines)
    written = quarantine.append(rejected(check_activity(lines)))
    return written.drop("modified_at").withColumn(
        "file_id", F.col("file_id").cast("long")
    )


def clipped_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in pending files that would collide after truncation."""
    tables = Tables(spark, data_dir)
    return deliveries.find_code_collisions(tables.activity_files, tables.activity_lines)


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending lines that would be silently dropped because of a key conflict."""
    tables = Tables(spark, data_dir)
    return deliveries.find_conflicting_lines(
        tables.activity_files, tables.activity_lines, tables.holds, tables.full_codes
    )


def report_restatement(
    spark: SparkSession, data_dir: str, period: DayRange = defaults.REPORT_PERIOD
) -> DataFrame:
    """Show how loading the pending files would change a published holds report."""
    tables = Tables(spark, data_dir)
    return deliveries.find_restated_groups(
        tables.activity_files,
        tables.activity_lines,
        tables.holds,
        period,
        tables.full_codes,
    )


def missing_batch_days(
    spark: SparkSession, data_dir: str, period: DayRange = defaults.CURRENT_PERIOD
) -> DataFrame:
    """Find date gaps in the daily feed."""
    tables = Tables(spark, data_dir)
    return deliveries.find_batch_date_gaps(tables.activity_files, tables.holds, period)


def truncated_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored batches that are missing the trailing lines of their source file."""
    tables = Tables(spark, data_dir)
    return deliveries.find_truncated_batches(
        tables.activity_files, tables.activity_lines, tables.archive_lines, tables.holds
    )


def extract_losses(
    spark: SparkSession, data_dir: str, run_day: int = defaults.RUN_DAY
) -> DataFrame:
    """Count closed holds per branch that would be dropped on extract or rejected on load."""
    tables = Tables(spark, data_dir)
    return deliveries.count_extract_outcomes(tables.live_holds, tables.catalog, run_day)


def history_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that fail each data quality check, per batch."""
    return history.count_failed_checks(Tables(spark, data_dir).holds)


def code_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled codes in the store, each with its canonical spelling."""
    return history.find_spelling_variants(Tables(spark, data_dir).holds)


def line_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the line numbers of each stored batch."""
    return history.find_line_number_gaps(Tables(spark, data_dir).holds)


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival lag to show when a period's report can be considered complete."""
    return history.arrival_lags(Tables(spark, data_dir).holds)


def purge_impact_by_year(
    spark: SparkSession, data_dir: str, milestone: int = defaults.NEXT_PURGE_MILESTONE
) -> DataFrame:
    """Show which report years a purge would leave incomplete."""
    return history.purge_impact(Tables(spark, data_dir).holds, milestone)


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored batch can be rebuilt from the archive."""
    tables = Tables(spark, data_dir)
    return history.reconcile_archive(
        tables.holds, tables.archive_lines, tables.full_codes
    )


def backup_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each backup can still restore its purged rows."""
    tables = Tables(spark, data_dir)
    return history.backup_health(tables.backup_lines, tables.holds)


def identical_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that are exact duplicates of an earlier batch."""
    return repeats.find_resent_batches(Tables(spark, data_dir).holds)


def holds_report_without_resends(
    spark: SparkSession, data_dir: str, period: DayRange = defaults.REPORT_PERIOD
) -> DataFrame:
    """Compute the holds report with and without duplicate batches."""
    return repeats.report_without_resends(Tables(spark, data_dir).holds, period)


def similar_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate batches."""
    return repeats.find_similar_batch_pairs(Tables(spark, data_dir).holds)


def repeated_payload_inflation(
    spark: SparkSession, data_dir: str, period: DayRange = defaults.REPORT_PERIOD
) -> DataFrame:
    """Measure how much duplicate payloads may inflate each branch's hold count."""
    return repeats.count_duplicate_payloads(Tables(spark, data_dir).holds, period)


def unmatched_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checkouts per branch that are dropped by the catalog join."""
    tables = Tables(spark, data_dir)
    return checkouts.count_unmatched_checkouts(tables.checkouts, tables.catalog)


def unusual_branch_days(
    spark: SparkSession, data_dir: str, period: DayRange = defaults.REPORT_PERIOD
) -> DataFrame:
    """Find daily checkout anomalies per branch, such as closures, data loss and spikes."""
    return checkouts.find_anomalous_days(Tables(spark, data_dir).checkouts, period)
