"""Tests for WARC processing. All pages and corrupt records are synthetic."""

import gzip
import hashlib
import json
import zlib

import pytest

from holdlake.errors import InvalidArgumentError
from holdlake.llm.derivatives import (
    build_derivatives,
    compute_digest,
    write_derivatives,
)
from holdlake.llm.markup import Page, parse_page
from holdlake.llm.warc import extract_header, read_warc, write_warc
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import get_physical_plan, rows, settings

RECORDS_SCHEMA = "headers string, block binary"
SAMPLE_HTML = (
    '<html><head><title> A &amp; B </title><style>p{}</style><script>x="</p>"</script></head>'
    '<body><!-- <a href="no"> --><h1>Caf&eacute;</h1><P title="a>b">one <b>two</b>\n three<br>'
    "<a class=x HREF='/next?a=1&amp;b=2'>on</a><img src=pic.png> 1 < 2</p></body></html>"
)


def make_record(record_type, record_id, block, *extra_headers):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:test:{record_id}>",
        *extra_headers,
    ]
    return "\r\n".join([*lines, f"Content-Length: {len(block or b'')}"]), block


def response(record_id, payload, *http_headers, warc=()):
    http_head = "\r\n".join(
        ["HTTP/1.1 200 OK", *(http_headers or ["Content-Type: text/html"]), "", ""]
    )
    return make_record("response", record_id, http_head.encode() + payload, *warc)


def serialize_record(headers, block):
    return headers.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def derive_records(spark, records):
    derived = build_derivatives(
        with_conflicting_columns(create_df(spark, RECORDS_SCHEMA, records))
    ).collect()
    return [
        (
            dict(line.split(": ", 1) for line in row.headers.split("\r\n")[1:]),
            bytes(row.block),
        )
        for row in derived
    ]


def test_parse_page_extracts_visible_text_title_and_links():
    links = [("a", "/next?a=1&b=2"), ("img", "pic.png")]
    assert parse_page(SAMPLE_HTML) == Page(
        "A & B\nCafé\none two three\non 1 < 2", "A & B", links
    )


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a "', "<!--", "<script>", '" ', " ", "1"]
)
def test_parse_page_does_not_hang_on_malformed_markup(piece):
    assert parse_page("<a &#" + piece * 200_000).links == []


def test_arbitrary_bytes_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    nested_records = serialize_record(*make_record("response", "inner", b"x")) * 2
    blocks = [
        b"",
        bytes(range(256)),
        b"\n" + nested_records,
        b"\r\n\r\n",
        b"z" * (1 << 24),
        b"z",
        b"z",
    ]
    records = [make_record("resource", "same", block) for block in blocks]
    write_warc(
        create_df(spark, RECORDS_SCHEMA, [*records, (None, b"")]).coalesce(1),
        f"{tmp_path}/out",
    )

    (file,) = (tmp_path / "out").iterdir()
    members, compressed = [], file.read_bytes()
    while compressed:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(compressed))
        compressed = decompressor.unused_data
    assert file.name == "000000.warc.gz"
    assert list(filter(None, members)) == [
        serialize_record(*record) for record in records
    ]
    actual = rows(
        read_warc(spark, f"{tmp_path}/out"), "place", "headers", "block", "damaged"
    )
    assert actual == [
        (position, *record, False) for position, record in enumerate(records)
    ]
    with pytest.raises(InvalidArgumentError):
        write_warc(create_df(spark, RECORDS_SCHEMA, records[:1]), f"{tmp_path}/out")


def test_reads_uncompressed_file_across_multiple_splits(spark, tmp_path):
    records = [make_record("resource", n, b"\r\n" * n) for n in range(40)]
    (tmp_path / "a.warc").write_bytes(
        b"".join(serialize_record(*record) for record in records)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "499"}):
        actual = rows(read_warc(spark, str(tmp_path)), "place", "headers", "block")
    assert [(headers, block) for _, headers, block in actual] == records


def test_reader_recovers_after_invalid_content_length(spark, tmp_path):
    valid_record = serialize_record(*make_record("response", "good", b"12345"))
    corrupt_records = [
        valid_record.replace(b"Length: 5", b"Length: " + length)
        for length in (b"99999", b"2", b"")
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(valid_record.join([*corrupt_records, valid_record[:-6]]))
    )
    actual = rows(read_warc(spark, str(tmp_path)), "place", "damaged")
    assert [damaged for _, damaged in actual] == [True, False] * 3 + [True]


def test_derived_records_reference_source_and_preserve_headers_and_digests(spark):
    payload_digest = "sha256:" + hashlib.sha256(SAMPLE_HTML.encode()).hexdigest()
    warc_headers = {
        "WARC-Target-URI": "http://a.test/",
        "WARC-Date": "2020-01-02T03:04:05Z",
        "WARC-Block-Digest": compute_digest(b"something else"),
        "WARC-Payload-Digest": payload_digest,
    }
    http_headers = ["Content-Type: text/html", "Via: a", "Via: b"]
    record = response(
        "r",
        SAMPLE_HTML.encode(),
        *http_headers,
        warc=[f"{k}: {v}" for k, v in warc_headers.items()],
    )
    (metadata_headers, metadata_json), (conversion_headers, text) = derived = (
        derive_records(spark, [record])
    )

    for headers, block in derived:
        assert headers["WARC-Refers-To"] == "<urn:test:r>"
        assert [headers["WARC-Target-URI"], headers["WARC-Date"]] == list(
            warc_headers.values()
        )[:2]
        assert headers["WARC-Source-Block-Digest"] == warc_headers["WARC-Block-Digest"]
        assert headers["WARC-Source-Payload-Digest"] == payload_digest
        assert headers["WARC-Block-Digest"] == compute_digest(block)
        assert int(headers["Content-Length"]) == len(block)
    metadata = json.loads(metadata_json)
    assert (metadata_headers["WARC-Type"], conversion_headers["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert metadata["Conversion-Record-ID"] == conversion_headers["WARC-Record-ID"]
    assert (
        conversion_headers["WARC-Metadata-Record-ID"]
        == metadata_headers["WARC-Record-ID"]
    )
    assert warc_headers.items() <= dict(metadata["WARC-Headers"]).items()
    assert metadata["HTTP-Headers"] == [line.split(": ") for line in http_headers]
    assert (metadata["Block-Digest-Matches"], metadata["Payload-Digest-Matches"]) == (
        False,
        True,
    )
    assert (metadata["Title"], text.decode()) == ("A & B", parse_page(SAMPLE_HTML).text)
    assert derive_records(spark, [record, record]) == derived * 2
    assert compute_digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_derives_metadata_for_all_responses_and_conversions_for_readable_text(spark):
    compressed = gzip.compress(b"<p>packed")
    chunked = b"3;x\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    responses = [
        response("latin", b"\xe9", "Content-Type: text/html; charset=ISO-8859-1"),
        response("meta", b'<meta charset="koi8-r">\xc1'),
        response("unknown", b"\xff", "Content-Type: text/html; charset=rot13"),
        response("plain", b"<b>", "Content-Type: text/plain"),
        response(
            "chunked", chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        response("long", b"<p>word" * 100_000),
        response("empty", b""),
        make_record("response", "null", None),
        response("image", b"\x89PNG", "Content-Type: image/png"),
        response("torn", b"not gzip", "Content-Encoding: gzip"),
    ]
    derived = derive_records(
        spark, [*responses, make_record("request", "other", b"GET /"), (None, None)]
    )
    texts = {
        headers["WARC-Refers-To"][10:-1]: block.decode()
        for headers, block in derived
        if headers["WARC-Type"] == "conversion"
    }
    assert len(derived) - len(texts) == len(responses)
    assert texts == {
        "latin": "é",
        "meta": "\N{CYRILLIC SMALL LETTER A}",
        "unknown": "\ufffd",
        "plain": "<b>",
        "chunked": "packed",
        "long": "\n".join(["word"] * 100_000),
        "empty": "",
        "null": "",
    }


@pytest.mark.parametrize("count", [0, 3])
def test_converts_crawl_to_wat_and_wet_files_without_shuffle(spark, tmp_path, count):
    crawl_df = create_df(
        spark, RECORDS_SCHEMA, [response(n, SAMPLE_HTML.encode()) for n in range(count)]
    )
    write_warc(crawl_df, f"{tmp_path}/crawl")
    derived_df = build_derivatives(read_warc(spark, f"{tmp_path}/crawl"))
    assert "Exchange" not in get_physical_plan(derived_df)
    write_derivatives(spark, f"{tmp_path}/crawl", f"{tmp_path}/derived")
    assert rows(read_warc(spark, f"{tmp_path}/derived"), "headers", "block") == rows(
        derived_df
    )
    actual = (
        read_warc(spark, f"{tmp_path}/derived")
        .select("file", extract_header("warc-type"))
        .collect()
    )
    expected = [(".wat.gz", "metadata")] * count + [(".wet.gz", "conversion")] * count
    assert sorted((file[-7:], record_type) for file, record_type in actual) == expected
