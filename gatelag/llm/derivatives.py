"""Derive metadata and plain-text records (as in WAT and WET files) from WARC responses."""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from gatelag.llm.blocks import BLOCK_BYTES, Batches, rebatch_by_size
from gatelag.llm.warc import MAX_BLOCK_BYTES, field
from gatelag.llm.web_pages import (
    ConversionError,
    Page,
    Response,
    fields_to_dict,
    parse_fields,
)

_MARKUP_TYPES = ("text/html", "application/xhtml+xml", "")
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def derive_records(
    records: DataFrame,
    created: str | None = None,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Derive a `metadata` record from each response, plus a `conversion` record if it is text.

    Both reference the response in `WARC-Refers-To`, and the metadata references the conversion in
    `WARC-Concurrent-To`. The metadata is JSON containing all of the response's WARC and HTTP
    headers, its block and payload digests, whether its declared digests are valid, its title and
    its links. The conversion is the full text in UTF-8. Each record has its own `WARC-Block-Digest`
    and the response's digests as `WARC-Refers-To-Block-Digest` and `WARC-Refers-To-Payload-Digest`.

    Payloads encoded with gzip, deflate, br or zstd are decompressed. If there is no conversion, the
    metadata's `conversion_skipped` gives the reason: the payload is not text, its encoding is
    unsupported or corrupt, or it decompresses to more than `max_block_bytes`, the per-record limit
    of `read_archives`.

    Records are dated `created`, defaulting to the response's date. Their ids are derived from the
    response's id, date and content, so reruns and duplicate rows produce identical records. No
    shuffle is required.

    Other record types and rows without a header are skipped. A null block is treated as empty and
    converts to empty text. A response without an id is referenced by its block digest. Only the
    `header` and `block` columns are read.
    """

    def derive_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "block"):
            responses = zip(
                batch["header"].to_pylist(), batch["block"].to_pylist(), strict=True
            )
            buffer, buffered_bytes = [], 0
            for response in responses:
                for record in _derive_from_response(
                    *response, created, max_block_bytes
                ):
                    buffer.append(record)
                    buffered_bytes += len(record["block"])
                # Small responses can decompress to large texts, so flush to limit memory use.
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer)

    responses = records.filter(f"lower({field('WARC-Type')}) = 'response'")
    content = responses.selectExpr("header", "coalesce(block, X'') AS block")
    return content.mapInArrow(derive_batches, "header string, block binary")


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the usual WARC header format, `sha1:<base32>`."""
    return _format_digest(hashlib.sha1(content).digest())


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _derive_from_response(
    header: str, block: bytes, created: str | None, max_bytes: int
) -> Iterator[dict]:
    version, fields = parse_fields(header)
    warc_headers = fields_to_dict(fields)
    response = Response.parse(block)
    digests = {
        "block": _verify_digest(block, warc_headers["warc-block-digest"]),
        "payload": _verify_digest(
            response.payload, warc_headers["warc-payload-digest"]
        ),
    }
    source_id = (
        warc_headers["warc-record-id"] or f"<urn:{digests['block']['computed']}>"
    )
    date = warc_headers["warc-date"]
    reference_headers = {
        "WARC-Date": created or date or _UNKNOWN_DATE,
        "WARC-Target-URI": warc_headers["warc-target-uri"],
        "WARC-Refers-To": source_id,
        "WARC-Refers-To-Date": date,
        **{
            f"WARC-Refers-To-{part.title()}-Digest": digest_info["declared"]
            or digest_info["computed"]
            for part, digest_info in digests.items()
        },
    }

    def make_record_id(record_type: str) -> str:
        name = f"{record_type} {source_id} {date} {digests['block']['computed']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    try:
        page, skip_info = _parse_page(response, max_bytes), {}
    except ConversionError as error:
        page, skip_info = None, {"conversion_skipped": str(error)}
    if page:
        conversion_id = make_record_id("conversion")
        yield _build_record(
            "conversion", conversion_id, reference_headers, "text/plain", page.text
        )
        reference_headers["WARC-Concurrent-To"] = conversion_id
    metadata = {
        "warc": {"version": version, "headers": fields},
        "http": {"status_line": response.status_line, "headers": response.headers},
        "digests": digests,
        "payload_bytes": len(response.payload),
        "page": page and {"title": page.title, "links": page.links},
        **skip_info,
    }
    content = json.dumps(metadata, separators=(",", ":"))
    yield _build_record(
        "metadata",
        make_record_id("metadata"),
        reference_headers,
        "application/json",
        content,
    )


def _parse_page(response: Response, max_bytes: int) -> Page:
    media_type = response.named["content-type"].partition(";")[0].strip().lower()
    is_markup = media_type in _MARKUP_TYPES
    if not is_markup and media_type != "text/plain":
        raise ConversionError(f"not HTML or plain text: {media_type}")
    text = response.text(max_bytes)
    return Page.parse(text) if is_markup else Page(text, None, [])


def _verify_digest(content: bytes, declared: str) -> dict:
    """Return the computed and declared digests, and whether the declared one is valid.

    `verified` is None if the declared digest is missing or uses an unsupported algorithm.
    """
    algorithm, _, expected = declared.lower().partition(":")
    sha1 = hashlib.sha1(content).digest()
    verified = None
    if (algorithm := algorithm.replace("-", "")) in ("md5", "sha1", "sha256", "sha512"):
        actual = (
            sha1 if algorithm == "sha1" else hashlib.new(algorithm, content).digest()
        )
        verified = expected == actual.hex() or (
            expected.rstrip("=")
            == base64.b32encode(actual).decode().lower().rstrip("=")
        )
    return {
        "computed": _format_digest(sha1),
        "declared": declared or None,
        "verified": verified,
    }


def _build_record(
    record_type: str,
    record_id: str,
    reference_headers: dict[str, str],
    media_type: str,
    text: str,
) -> dict:
    block = text.encode(errors="replace")
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        **reference_headers,
        "WARC-Block-Digest": digest(block),
        "Content-Type": f"{media_type}; charset=utf-8",
        "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value]
    return {"header": "\r\n".join(["WARC/1.1", *lines]), "block": block}
