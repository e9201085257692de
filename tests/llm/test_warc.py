"""Tests for WARC archives and the records derived from them. All responses are synthetic."""

import base64
import gzip
import hashlib
import json
from collections import Counter

import pyarrow as pa
import pytest

from gatelag.llm.derivatives import derive_records
from gatelag.llm.warc import read_archives, write_archives
from gatelag.llm.web_pages import Page, Response
from gatelag.operators.frames import create_small_frame

HTML_BODY = "<title>A &amp; B</title><p>Caf<b>é</b>\n open</p><a href='/x?a=1&amp;b'>more</a>".encode()
HTTP_HEADERS = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nVary: a\r\nVary: b\r\n\r\n"
)


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(name, block, *fields, kind="response"):
    id_fields = [f"WARC-Record-ID: <urn:{name}>"] if name else []
    length_field = f"Content-Length: {len(block or b'')}"
    return (
        "\r\n".join(
            ["WARC/1.0", f"WARC-Type: {kind}", *id_fields, *fields, length_field]
        ),
        block,
    )


def frame_warc_record(header, block):
    return header.encode() + b"\r\n\r\n" + (block or b"") + b"\r\n\r\n"


RECORDS = [
    record(
        "page",
        HTTP_HEADERS + HTML_BODY,
        "WARC-Date: 2020-02-03T04:05:06Z",
        "WARC-Target-URI: https://example.org/é",
        f"WARC-Block-Digest: {sha1(b'deliberately wrong')}",
        f"WARC-Payload-Digest: {sha1(HTML_BODY)}",
    ),
    record(
        "image",
        b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89\r\n\r\nWARC/1.0\r\n",
    ),
    record("long", HTTP_HEADERS + b"<p>word " * 100_000),
    *[record("empty", None)] * 2,
    record(None, b"no http"),
    record("asked", b"GET / HTTP/1.1\r\n\r\n", kind="request"),
]


@pytest.fixture(scope="module")
def records(spark):
    df = create_small_frame(
        spark, [*RECORDS, (None, b"stray")], "header string, block binary"
    )
    return df.coalesce(2).selectExpr("*", "1 AS record", "2 AS name")


@pytest.fixture(scope="module")
def derived(records):
    """Return derived records' header fields and content, keyed by source ID and WARC type."""
    records_by_key = {}
    rows = derive_records(records).collect()
    for header, block in rows:
        fields = dict(line.split(": ", 1) for line in header.split("\r\n")[1:])
        assert fields["WARC-Block-Digest"] == sha1(block)
        assert fields["Content-Length"] == str(len(block))
        records_by_key[fields["WARC-Refers-To"][5:-1], fields["WARC-Type"]] = (
            fields,
            block.decode(),
        )
    assert (len(rows), len({row.header for row in rows}), len(records_by_key)) == (
        11,
        9,
        9,
    )
    return records_by_key


def test_derived_records_are_linked_and_preserve_headers_and_digests(derived):
    conversion, text = derived["page", "conversion"]
    metadata, content = derived["page", "metadata"]
    assert text == "A & B\nCafé open\nmore"
    assert metadata["WARC-Concurrent-To"] == conversion["WARC-Record-ID"]
    assert metadata["WARC-Record-ID"] != conversion["WARC-Record-ID"]
    for fields in (conversion, metadata):
        assert fields["WARC-Target-URI"] == "https://example.org/é"
        assert (
            fields["WARC-Date"]
            == fields["WARC-Refers-To-Date"]
            == "2020-02-03T04:05:06Z"
        )
        assert fields["WARC-Refers-To-Payload-Digest"] == sha1(HTML_BODY)

    parsed = json.loads(content)
    warc_headers, http_headers = (
        list(map(": ".join, parsed[section]["headers"])) for section in ("warc", "http")
    )
    assert warc_headers == RECORDS[0][0].split("\r\n")[1:]
    assert http_headers == ["Content-Type: text/html", "Vary: a", "Vary: b"]
    assert parsed["page"] == {"title": "A & B", "links": ["/x?a=1&b"]}
    assert parsed["digests"]["payload"]["verified"] is True
    assert parsed["digests"]["block"] == {
        "computed": sha1(HTTP_HEADERS + HTML_BODY),
        "declared": sha1(b"deliberately wrong"),
        "verified": False,
    }


def test_derive_records_handles_edge_case_responses(derived):
    assert ("image", "metadata") in derived and ("image", "conversion") not in derived
    assert derived["long", "conversion"][1] == "\n".join(["word"] * 100_000)
    assert derived["empty", "conversion"][1] == ""
    assert derived[sha1(b"no http"), "conversion"][1] == "no http"


def test_archives_round_trip_and_are_standard_gzip(spark, records, tmp_path):
    write_archives(records.limit(1), str(tmp_path))
    names = [row.name for row in write_archives(records, str(tmp_path), 200).collect()]
    rows = read_archives(spark, str(tmp_path)).collect()
    actual = Counter((row.header, bytes(row.block)) for row in rows)
    assert actual == Counter((header, block or b"") for header, block in RECORDS)
    contents = (
        gzip.decompress((tmp_path / "archives" / name).read_bytes())
        for name in sorted(names)
    )
    assert len(names) > 2 and b"".join(contents) == b"".join(
        frame_warc_record(*rec) for rec in RECORDS
    )


def test_external_archives_are_read_up_to_first_corruption(spark, tmp_path):
    first, second = (frame_warc_record(*rec) for rec in RECORDS[:2])
    # All files except the first are deliberately corrupted.
    (tmp_path / "whole one.warc").write_bytes(first + second)
    (tmp_path / "short.warc").write_bytes(first + second[:-10])
    (tmp_path / "short.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:30]
    )
    (tmp_path / "other.warc").write_bytes(b"not an archive")
    rows = read_archives(spark, str(tmp_path)).collect()
    assert Counter(row.header for row in rows) == {
        RECORDS[0][0]: 3,
        RECORDS[1][0]: 1,
        None: 3,
    }
    assert all((row.header is None) == (row.damage is not None) for row in rows)


def test_oversized_record_is_reported_and_reading_continues(spark, tmp_path):
    page, _, oversized = (frame_warc_record(*rec) for rec in RECORDS[:3])
    # The last record deliberately declares an incorrect Content-Length.
    truncated = frame_warc_record(f"WARC/1.0\r\nContent-Length: {10**17}", b"short")
    (tmp_path / "crawl.warc").write_bytes(oversized + page + truncated)
    oversized_row, valid_row, truncated_row = read_archives(
        spark, str(tmp_path), max_block_bytes=1000
    ).collect()
    assert oversized_row.header is None and "<urn:long>" in oversized_row.damage
    assert (valid_row.header, valid_row.block) == RECORDS[0]
    assert truncated_row.damage.endswith("cut short")


@pytest.mark.parametrize(
    ("headers", "body", "text"),
    [
        (b"Transfer-Encoding: chunked", b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n", "abc"),
        (b"Transfer-Encoding: chunked", b"joined already", "joined already"),
        (b"Content-Encoding: gzip", gzip.compress(b"packed", mtime=0), "packed"),
        (b"Content-Encoding: br", b"unknown", None),
        (b"Content-Type: text/html;\r\n charset=latin-1", b"\xe9", "é"),
        (
            b"Content-Type: text/html",
            b"<meta charset='cp1252'>\x80",
            "<meta charset='cp1252'>€",
        ),
        (b"Content-Type: text/html; charset=nonsense", b"\xc3\xa9\xff", "é�"),
        (
            b"Content-Type: text/html; charset=nonsense",
            b"charset=koi8-r \xc1",
            "charset=koi8-r а",
        ),
        (b"Content-Type: text/html; charset=ISO-8859-1", b"\x93\xe9\x94", "“é”"),
        (b"Content-Type: text/html; charset=gb2312", "體".encode("gbk"), "體"),
        (b"Content-Type: text/html; charset=utf-16le", b"a\x00", "a"),
        (
            b"Content-Type: text/html",
            b"<meta charset=utf-16>\xc3\xa9",
            "<meta charset=utf-16>é",
        ),
        (b"Content-Type: text/html; charset=unicode_escape", b"a\\nb", "a\\nb"),
        (b"Content-Type: text/html; charset=base64", b"abcd", "abcd"),
    ],
)
def test_payloads_are_decoded(headers, body, text):
    assert (
        Response.parse(b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n\r\n" + body).decoded()
        == text
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ('<script>var t="</p>";</script>a<!-- <p>b -->c<STYLE>p{}</STYLE>', "ac"),
        ('<p title="x > y">1 < 2<br>&lt;p&gt;', "1 < 2\n<p>"),
        ("kept<script>never closed", "kept"),
        ("kept" + "<a href='" * 50_000, "kept"),
        (f"<a href='&#{'7' * 5000};'>&#{'0' * 5000}65;&#{'9' * 5000};&#233;", "A�é"),
    ],
    ids=["hidden", "brackets", "open script", "open tags", "endless entities"],
)
def test_text_is_extracted_from_malformed_html(markup, text):
    assert Page.parse(markup).text == text


def test_compressed_pages_are_converted_or_report_skip_reason(spark):
    def make_response(name, encoding, body):
        http_headers = f"HTTP/1.1 200 OK\r\nContent-Encoding: {encoding}\r\n\r\n"
        return record(name, http_headers.encode() + body)

    def compress(content, codec):
        return pa.compress(content, codec, asbytes=True)

    limit = 3 << 20
    codecs = {"gzip": "gzip", "br": "brotli", "zstd": "zstd"}
    at_limit, over_limit = (HTML_BODY.rjust(size) for size in (limit, limit + 1))
    rows = [
        *(
            make_response(name, name, compress(at_limit, codec))
            for name, codec in codecs.items()
        ),
        *(
            make_response(f"long-{name}", name, compress(over_limit, codec))
            for name, codec in codecs.items()
        ),
        # Deliberately corrupted synthetic payloads.
        *(make_response(f"broken-{name}", name, b"\xff" * 20) for name in codecs),
        make_response(
            "twice", "gzip, br", compress(compress(HTML_BODY, "gzip"), "brotli")
        ),
        make_response(
            "members",
            "gzip",
            compress(HTML_BODY[:9], "gzip") + compress(HTML_BODY[9:], "gzip"),
        ),
        make_response(
            "frames",
            "zstd",
            compress(HTML_BODY[:9], "zstd") + compress(HTML_BODY[9:], "zstd"),
        ),
        make_response("odd", "rot13", HTML_BODY),
        RECORDS[1],
    ]
    responses_df = create_small_frame(spark, rows, "header string, block binary")
    texts, skip_reasons = {}, {}
    for header, block in derive_records(responses_df, max_block_bytes=limit).collect():
        fields = dict(line.split(": ", 1) for line in header.split("\r\n")[1:])
        name = fields["WARC-Refers-To"][5:-1]
        if fields["WARC-Type"] == "conversion":
            texts[name] = block.decode()
        elif reason := json.loads(block).get("conversion_skipped"):
            skip_reasons[name] = reason
    assert texts == dict.fromkeys(
        [*codecs, "twice", "members", "frames"], "A & B\nCafé open\nmore"
    )
    assert skip_reasons == {
        **{
            f"long-{name}": f"the payload inflates to over {limit} bytes"
            for name in codecs
        },
        **{f"broken-{name}": f"broken content encoding: {name}" for name in codecs},
        "odd": "unknown content encoding: rot13",
        "image": "not HTML or plain text: image/png",
    }
