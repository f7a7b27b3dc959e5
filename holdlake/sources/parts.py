"""Write text in parallel as size-bounded part files, preserving line order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlake.operators.sizing import growing_block_index
from holdlake.sources.filesystem import FileSystem

LINES_IN_FIRST_PART = 100_000
LINES_PER_PART = 2_000_000


def part_name_for_line(
    line_index: Column, lines_per_part: int = LINES_PER_PART
) -> Column:
    """Return the part name for a zero-based line index, zero-padded to sort in part order."""
    return F.lpad(
        growing_block_index(line_index, LINES_IN_FIRST_PART, lines_per_part).cast(
            "string"
        ),
        19,
        "0",
    )


def write_parts(lines: DataFrame, output_dir: str) -> dict[str, str]:
    """Write one file per ``part``, containing its ``text`` ordered by ``place``.

    All lines of a part must be in the same partition, and part names must not need path escaping.
    Returns a mapping from part name to file path, sorted by name.
    """
    (
        lines.sortWithinPartitions("part", "place")
        .select("part", "text")
        .write.partitionBy("part")
        .option("maxRecordsPerFile", 0)
        .text(output_dir, compression="none")
    )
    fs = FileSystem(lines.sparkSession, output_dir)
    paths = {}
    for part_dir in fs.entries(output_dir):
        (part_file,) = fs.entries(f"{output_dir}/{part_dir.name}")
        paths[part_dir.name.removeprefix("part=")] = (
            f"{output_dir}/{part_dir.name}/{part_file.name}"
        )
    return paths


def commit_parts(fs: FileSystem, parts: Sequence[str], target: str) -> list[str]:
    """Move staged parts to ``target`` (a directory if there are several) and return their paths."""
    paths = [
        f"{target}/part-{n:012d}.txt" if len(parts) > 1 else target
        for n in range(len(parts))
    ]
    for part, path in zip(parts, paths):
        fs.publish(part, path)
    return paths
