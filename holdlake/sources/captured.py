"""Read deliveries captured in two tables: file metadata and file lines."""

from pyspark.sql import DataFrame

from holdlake.functions.text import batch_date, is_activity_file
from holdlake.operators.ordering import number_lines
from holdlake.operators.sizing import broadcast_if_small


def filter_activity_files(files: DataFrame) -> DataFrame:
    """Keep only activity files, excluding leftover and unrelated files by name."""
    return files.filter(is_activity_file("file_name"))


def join_file_metadata(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return activity file lines joined with their file name, modification time and batch date."""
    return lines.join(_build_file_lookup(files), "file_id")


def number_activity_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return activity file lines with the same ``line_id`` as when read from a landing directory."""
    file_lookup = _build_file_lookup(files)
    # Join the file names after numbering to avoid shuffling them with every line.
    return number_lines(lines.join(file_lookup, "file_id", "semi")).join(
        file_lookup, "file_id"
    )


def _build_file_lookup(files: DataFrame) -> DataFrame:
    file_lookup = filter_activity_files(files).withColumn(
        "date_inserted", batch_date("file_name")
    )
    return broadcast_if_small(file_lookup)
