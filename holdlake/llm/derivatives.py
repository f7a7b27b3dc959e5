"""Convert web crawl responses into metadata (WAT) and plain-text (WET) records.

Both record types reference their response with ``WARC-Refers-To`` and inherit its target URI, date
and digests. The metadata record also contains all of the response's WARC and HTTP headers, the
digest verification results, its title and links, and the ID of its conversion record. IDs and
dates depend only on the response, so a retried task writes identical bytes. No shuffle is needed.

Edge cases:

* Non-response records and records without headers are skipped. Empty input gives empty output.
* Every response yields a metadata record, even if it is a duplicate, null, corrupt or not HTTP.
* A conversion record follows for HTML or other text payloads of any length, including empty ones.
  Bytes that are invalid in the payload's character set are replaced with U+FFFD.
"""

import base64
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdlake.llm.markup import Page, parse_page
from holdlake.llm.warc import Record, convert_warc, record_type
from holdlake.llm.workers import Batches, rows_to_batches, map_batches, rows_of

_RECORD_SCHEMA = pa.schema({"headers": pa.string(), "block": pa.binary()})
_JSON_ENCODER = json.JSONEncoder(check_circular=False, separators=(",", ":"))
_HEADER_FIELD = re.compile(r"\n([^\s:]+):([^\r\n]*(?:\r?\n[ \t][^\r\n]*)*)")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_BASE32_PAIRS = [
    base64.b32encode((n << 30).to_bytes(5, "big"))[:2].decode() for n in range(1024)
]
# HTML must declare its character set within this many bytes.
_CHARSET_BYTES = 1024


def build_derivatives(records_df: DataFrame) -> DataFrame:
    """Build WAT and WET records (``headers``, ``block``) for the responses in ``records_df``."""

    def derive(batches: Batches) -> Batches:
        derived = (
            record
            for head, block in rows_of(batches)
            for record in _derive_records(head, block or b"")
        )
        return rows_to_batches(derived, _RECORD_SCHEMA, sized_by="block")

    return map_batches(
        records_df.dropna(subset="headers").select("headers", "block"),
        derive,
        _RECORD_SCHEMA,
    )


def write_derivatives(spark: SparkSession, crawl_path: str, output_path: str) -> None:
    """Convert the WARC files under ``crawl_path`` to WAT and WET files in a new directory."""
    convert_warc(spark, crawl_path, _derive_records, output_path)


def compute_digest(content: bytes) -> str:
    """Return a digest in the conventional WARC format: Base32-encoded SHA-1."""
    digest_int = int.from_bytes(hashlib.sha1(content).digest(), "big")
    return "sha1:" + "".join(
        [_BASE32_PAIRS[digest_int >> bit & 1023] for bit in range(150, -1, -10)]
    )


def _derive_records(head: str, block: bytes) -> Iterator[Record]:
    if record_type(head) != "response":
        return
    warc_fields, warc_headers = _fields(head)
    http_head, payload = _split_http(block)
    http_fields, http_headers = _fields(http_head)
    page = _parse_payload(payload, http_headers if http_head else warc_headers)

    source_id = warc_headers.get("warc-record-id") or compute_digest(
        head.encode() + block
    )
    metadata_id, conversion_id = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}').urn}>"
        for warc_type in ("metadata", "conversion")
    )
    inherited = {
        "WARC-Refers-To": warc_headers.get("warc-record-id"),
        "WARC-Target-URI": warc_headers.get("warc-target-uri"),
        "WARC-Date": warc_headers.get("warc-date"),
        "WARC-Source-Block-Digest": warc_headers.get("warc-block-digest"),
        "WARC-Source-Payload-Digest": warc_headers.get("warc-payload-digest"),
    }
    metadata = {
        "WARC-Headers": warc_fields,
        "Block-Length": len(block),
        "Block-Digest-Matches": _verify_digest(
            warc_headers.get("warc-block-digest"), block
        ),
        "HTTP-Status": http_head.partition("\n")[0].strip() or None,
        "HTTP-Headers": http_fields,
        "Payload-Length": len(payload),
        "Payload-Digest-Matches": _verify_digest(
            warc_headers.get("warc-payload-digest"), payload
        ),
        "Conversion-Record-ID": conversion_id if page else None,
        "Title": page.title if page else None,
        "Links": page.links if page else [],
    }
    yield _build_record(
        "metadata",
        metadata_id,
        inherited,
        "application/json",
        _JSON_ENCODER.encode(metadata),
    )
    if page:
        wet_headers = {**inherited, "WARC-Metadata-Record-ID": metadata_id}
        yield _build_record(
            "conversion",
            conversion_id,
            wet_headers,
            "text/plain; charset=utf-8",
            page.text,
        )


def _build_record(
    warc_type: str,
    record_id: str,
    inherited: Mapping[str, str | None],
    media_type: str,
    content: str,
) -> Record:
    block = content.encode(errors="replace")
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        **inherited,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Type": media_type,
        "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value]
    return "\r\n".join(["WARC/1.0", *lines]), block


def _fields(head: str) -> tuple[list[tuple[str, str]], dict[str, str]]:
    """Parse the header fields after the first line.

    Returns all fields in order, and a mapping from each lowercased name to its first value.
    """
    fields = [(name, value.strip()) for name, value in _HEADER_FIELD.findall(head)]
    return fields, {name.lower(): value for name, value in reversed(fields)}


def _split_http(block: bytes) -> tuple[str, bytes]:
    if not block.startswith(b"HTTP/"):
        return "", block
    header_end = _HTTP_HEADER_END.search(block)
    return block[: header_end.start()].decode("latin-1"), block[header_end.end() :]


def _verify_digest(expected: str | None, content: bytes) -> bool | None:
    """Verify a hex or Base32 digest. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or (
        value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")
    )


def _parse_payload(payload: bytes, headers: Mapping[str, str]) -> Page | None:
    """Parse a payload, or return None if it is not text or cannot be dechunked or decompressed."""
    content_type = headers.get("content-type", "text/html").lower()
    if not content_type.startswith(("text/", "application/xhtml")):
        return None
    content_encoding = headers.get("content-encoding", "").lower()
    try:
        if "chunked" in headers.get("transfer-encoding", "").lower():
            payload = b"".join(_iter_http_chunks(io.BytesIO(payload)))
        if content_encoding not in ("", "identity"):
            payload = zlib.decompressobj(32 + zlib.MAX_WBITS).decompress(payload)
    except (ValueError, OverflowError, zlib.error):
        return None
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        payload, 0, _CHARSET_BYTES
    )
    try:
        text = payload.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        text = payload.decode(errors="replace")
    return parse_page(text) if "html" in content_type else Page(text, None, [])


def _iter_http_chunks(stream: io.BytesIO) -> Iterator[bytes]:
    while size := int(stream.readline().partition(b";")[0].strip() or b"0", 16):
        yield stream.read(size)
        stream.readline()
