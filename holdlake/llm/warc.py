"""Read and write WARC files (ISO 28500) on any file system that Spark supports.

A *record* is a row of ``headers`` (the header text, starting at the version line) and ``block``
(the content as bytes). Reads and writes stream through Spark's text data source, which preserves
arbitrary bytes, so no task holds a whole file in memory and failed tasks leave no partial output.
"""

import gzip
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake.errors import InvalidArgumentError
from holdlake.llm.workers import Batches, rows_to_batches, map_batches, rows_of
from holdlake.sources.filesystem import FileSystem, literal_path

Record = tuple[str, bytes]

_DOUBLE_CRLF = b"\r\n\r\n"
_VERSION = "WARC/1."
_CONTENT_LENGTH = re.compile(rb"\nContent-Length:[ \t]*([0-9]{1,18})", re.IGNORECASE)
_TYPE = re.compile(r"\nWARC-Type:[ \t]*(\S+)", re.IGNORECASE)
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_SUFFIXES = {"metadata": "warc.wat.gz", "conversion": "warc.wet.gz"}
_READ_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "place": pa.int64(),
        "headers": pa.string(),
        "block": pa.binary(),
        "damaged": pa.bool_(),
    }
)
_WRITE_SCHEMA = pa.schema({"suffix": pa.string(), "member": pa.binary()})


def extract_header(name: str, headers: Column | str = "headers") -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null."""
    value = F.regexp_extract(headers, rf"\n(?i:{re.escape(name)}):([^\r\n]*)", 1)
    return F.nullif(F.trim(value), F.lit(""))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``.gz`` and ``.warc`` records under ``folder``, keyed by ``file`` and ``place``.

    A record is framed by its ``Content-Length``, so its block may contain embedded WARC text. If the
    length does not match, the record is flagged as ``damaged`` and reading resumes at the next one.
    The same happens when Spark splits an uncompressed file inside a record with embedded WARC text.
    """
    fragments = _read_fragments(spark, folder)
    return map_batches(
        fragments,
        lambda batches: rows_to_batches(_parse_records(batches), _READ_SCHEMA, "block"),
        _READ_SCHEMA,
    )


def write_warc(records: DataFrame, output_dir: str, compression_level: int = 1) -> None:
    """Write records to a new directory, one gzip member per record, as WARC indexes require.

    Each task writes metadata records to a ``.warc.wat.gz`` file, conversion records to a
    ``.warc.wet.gz`` file and all others to a ``.warc.gz`` file. The directory becomes visible only
    once the write is complete.
    """
    _write(
        records.dropna(subset="headers").select("headers", "block"),
        rows_of,
        output_dir,
        compression_level,
    )


def convert_warc(
    spark: SparkSession,
    input_dir: str,
    convert: Callable[[str, bytes], Iterable[Record]],
    output_dir: str,
    compression_level: int = 1,
) -> None:
    """Read records, flat-map them with ``convert``, and write the results in one pass per task."""

    def convert_records(batches: Batches) -> Iterator[Record]:
        for _, _, headers, block, _ in _parse_records(batches):
            yield from convert(headers, block)

    _write(
        _read_fragments(spark, input_dir),
        convert_records,
        output_dir,
        compression_level,
    )


def record_type(headers: str) -> str | None:
    """Return a record's ``WARC-Type``, or None if it is missing."""
    match = _TYPE.search(headers)
    return match[1] if match else None


def _read_fragments(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.options(pathGlobFilter="*.{gz,warc}", recursiveFileLookup=True)
    return reader.text(literal_path(folder), lineSep=f"\n{_VERSION}").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )


def _parse_records(batches: Batches) -> Iterator[tuple]:
    for (file, split_start), rows in groupby(rows_of(batches), lambda row: row[:2]):
        for position, record in enumerate(
            _reassemble_records((row[2] for row in rows), split_start), split_start
        ):
            yield file, position, *record


def _write(
    df: DataFrame,
    to_records: Callable[[Batches], Iterable[Record]],
    output_dir: str,
    compression_level: int,
) -> None:
    def compress_record(headers: str, block: bytes | None) -> tuple[str, bytes]:
        member = gzip.compress(
            _DOUBLE_CRLF.join([headers.encode(), block or b"", b""]),
            compression_level,
            mtime=0,
        )
        # The text writer requires a line separator. A gzip member ends with the high byte of its
        # length, usually zero, so drop that byte and let the NUL separator restore it. If the byte
        # is nonzero, append an empty member first.
        truncated_member = (member + _EMPTY_MEMBER if member[-1] else member)[:-1]
        return _SUFFIXES.get(record_type(headers), "warc.gz"), truncated_member

    def compress_partition(batches: Batches) -> Batches:
        return rows_to_batches(
            starmap(compress_record, to_records(batches)),
            _WRITE_SCHEMA,
            sized_by="member",
        )

    fs = FileSystem(df.sparkSession, output_dir)
    if fs.exists(output_dir):
        raise InvalidArgumentError(f"{output_dir} exists already")
    members = map_batches(df, compress_partition, _WRITE_SCHEMA).select(
        "suffix", F.col("member").cast("string")
    )
    writer = members.write.partitionBy("suffix")
    with fs.working_folder(fs.absolute(output_dir).rpartition("/")[0]) as staging_dir:
        writer.text(f"{staging_dir}/parts", compression="none", lineSep="\0")
        fs.make_folder(f"{staging_dir}/files")
        for partition in fs.entries(f"{staging_dir}/parts"):
            for index, part_file in enumerate(
                fs.entries(f"{staging_dir}/parts/{partition.name}")
            ):
                name = f"{index:06d}.{partition.name.removeprefix('suffix=')}"
                fs.publish(
                    f"{staging_dir}/parts/{partition.name}/{part_file.name}",
                    f"{staging_dir}/files/{name}",
                )
        fs.publish(f"{staging_dir}/files", output_dir)


def _reassemble_records(
    raw_fragments: Iterable[bytes], split_start: int
) -> Iterator[tuple[str, bytes, bool]]:
    """Reassemble the records of the file split that begins at byte ``split_start``.

    The fragments are delimited by every version line, including those embedded in a block.
    """
    fragments = (
        _VERSION.encode() * (n > 0) + fragment + b"\n"
        for n, fragment in enumerate(raw_fragments, split_start)
    )
    pushback = deque()

    def next_fragment() -> bytes:
        return pushback.popleft() if pushback else next(fragments, b"")

    while fragment := next_fragment():
        headers, _, first_chunk = fragment.partition(_DOUBLE_CRLF)
        length_match = _CONTENT_LENGTH.search(headers)
        length = int(length_match[1]) if length_match else 0
        lookahead = []
        buffered_bytes = len(first_chunk)
        while buffered_bytes < length + len(_DOUBLE_CRLF) and (
            chunk := next_fragment()
        ):
            lookahead.append(chunk)
            buffered_bytes += len(chunk)
        content = b"".join([first_chunk, *lookahead])
        is_valid = (
            bool(length_match)
            and content.startswith(_DOUBLE_CRLF, length)
            and content[length:].isspace()
        )
        if not is_valid:
            pushback.extendleft(reversed(lookahead))
        yield headers.decode(errors="replace"), (
            content[:length] if is_valid else first_chunk
        ), not is_valid
