"""Delimited text exports: pipe-delimited dumps and CSV reports."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake.errors import IncompleteOutputError
from holdlake.functions.days import DayRange, day_label
from holdlake.functions.text import csv_line, join_fields, escape_leading_bom
from holdlake.schema import BACKUP_LINES, HOLD_COLUMNS
from holdlake.sources.editions import CommitLog, is_commit_name
from holdlake.sources.filesystem import FileSystem
from holdlake.sources.frames import create_empty_df, read_text_paths
from holdlake.sources.parts import commit_parts, write_parts

# monotonically_increasing_id() starts each partition at a multiple of this value.
_IDS_PER_TASK = 1 << 33


def backup_name(cutoff_date: int) -> str:
    """Return the backup name for a purge up to ``cutoff_date``."""
    return f"remove_{cutoff_date}.bak"


def export_delimited(holds: DataFrame, output_dir: str) -> None:
    """Export holds to a new directory: twelve fields per line, nulls empty, no header or quoting."""
    lines = holds.select(join_fields(HOLD_COLUMNS), F.monotonically_increasing_id())
    escaped_text = escape_leading_bom(
        F.col("text"), opens_file=F.col("id") % _IDS_PER_TASK == 0
    )
    lines.toDF("text", "id").select(escaped_text).write.option(
        "maxRecordsPerFile", 0
    ).text(output_dir)


def scan_dump(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Read all files under ``dump_dir`` into a ``line_text`` column."""
    return read_text_paths(spark, [dump_dir]).toDF("line_text")


def scan_backups(spark: SparkSession, backup_dir: str) -> DataFrame:
    """Read the lines of every ``.bak`` file or directory under ``backup_dir``, with the backup name.

    Backups that a purge left incomplete or that failed verification are skipped.
    """
    committed = {
        commit.path.rpartition("/")[2]
        for commit in CommitLog(spark, backup_dir).finished()
    }
    names = [entry.name for entry in FileSystem(spark, backup_dir).entries(backup_dir)]
    paths = [
        f"{backup_dir}/{name}"
        for name in names
        if name in committed or not is_commit_name(name)
    ]
    if not paths:
        return create_empty_df(spark, BACKUP_LINES)
    encoded_name = F.regexp_extract(
        "_metadata.file_path", r"/([^/]*\.bak)(?:/part-[^/]*)?\z", 1
    )
    name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    return (
        read_text_paths(spark, paths)
        .filter(encoded_name != "")
        .select(name.alias("backup_name"), F.col("value").alias("line_text"))
    )


def format_report_line(columns: Iterable[str]) -> Column:
    """Format a report row as CSV, with empty fields for the header's two date columns."""
    return csv_line([*map(F.col, columns), F.lit(None), F.lit(None)])


def write_report_csv(
    report: DataFrame,
    output_dir: str,
    name: str,
    columns: Mapping[str, str],
    period: DayRange,
) -> str:
    """Write a report in ``row_no`` order as one CSV file, and return the file's path.

    ``columns`` maps each column to its header label. The header ends with the period's start and
    end dates. A report has one row per code combination at any input size, so one task writes it.
    """
    spark = report.sparkSession
    header = ",".join(
        [*columns.values(), day_label(period.start), day_label(period.end)]
    )
    lines = (
        report.select(
            F.col("row_no").alias("place"), format_report_line(columns).alias("text")
        )
        .union(spark.range(1, numPartitions=1).withColumn("text", F.lit(header)))
        .withColumn("part", F.lit("report"))
        .repartition(1)
    )
    fs = FileSystem(spark, output_dir)
    with CommitLog(spark, f"{output_dir}/{name}").new(
        f"{period.start}_{period.end}"
    ) as commit_dir:
        path = f"{commit_dir}/{name}.csv"
        with fs.working_folder(commit_dir) as staging_dir:
            commit_parts(
                fs, list(write_parts(lines, f"{staging_dir}/parts").values()), path
            )
        if not fs.exists(path):
            raise IncompleteOutputError(f"no report was written to {commit_dir}")
    return path
