"""Extract the daily activity file from the live system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.functions.text import activity_file_name, join_fields
from holdlake.operators.filters import is_filled_before, is_inactive_older_than
from holdlake.operators.joins import attach_item_type
from holdlake.schema import PAYLOAD_COLUMNS
from holdlake.sources.editions import CommitLog

# Number of days unfilled holds remain in the live system before they are extracted.
RETENTION_DAYS = 90


def select_holds_to_extract(
    live_holds_df: DataFrame, run_day: int, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Select filled (``selection`` 1) and aged (2) holds. A hold matching both appears twice."""
    is_filled = is_filled_before(run_day)
    is_aged = is_inactive_older_than(run_day, retention_days)
    return (
        live_holds_df.filter(is_filled | is_aged)
        .withColumn(
            "selection", F.explode(F.array(F.when(is_filled, 1), F.when(is_aged, 2)))
        )
        .dropna(subset="selection")
    )


def extract_inactive_holds(
    live_holds_df: DataFrame,
    catalog_df: DataFrame,
    run_day: int,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Return ``selection`` and the payload columns for the holds to extract on ``run_day``."""
    selected_df = select_holds_to_extract(live_holds_df, run_day, retention_days)
    return attach_item_type(selected_df, catalog_df).select(
        "selection", *PAYLOAD_COLUMNS
    )


def write_extract(
    live_holds_df: DataFrame, catalog_df: DataFrame, run_day: int, output_dir: str
) -> str:
    """Write the daily extract under ``output_dir`` and return its path.

    Executors write part files in parallel; partitioning by ``selection`` orders them without a
    sort. A rerun commits a new version for the day, and loads see only that version. Line order
    can change between runs, so do not rerun a day that has already been loaded.
    """
    extract_df = extract_inactive_holds(live_holds_df, catalog_df, run_day)
    with CommitLog(extract_df.sparkSession, f"{output_dir}/{run_day}").new(
        "extract"
    ) as commit_dir:
        path = f"{commit_dir}/{activity_file_name(run_day)}"
        (
            extract_df.select("selection", join_fields(PAYLOAD_COLUMNS, closed=True))
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy("selection")
            .text(path)
        )
    return path
