"""Parse an HTTP response into headers and payload, and extract text and links from its HTML."""

import codecs
import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa

from gatelag.llm.warc import MAX_BLOCK_BYTES

Fields = list[tuple[str, str]]

_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_DECOMPRESS_CHUNK_BYTES = 1 << 20

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)

# Browsers decode these charsets as a superset, which is what pages declaring them actually use.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}
# Valid Python codecs that are not used to encode web pages.
_EXCLUDED_CODECS = ("idna", "punycode", "raw-unicode-escape", "unicode-escape", "utf-7")

# Elements that start a new line of text.
_BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|"
    "hr|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)
# Every pattern can also terminate at the end of input, to avoid backtracking on malformed markup.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_HIDDEN_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|noscript)(?![\w-]).*?(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_BLOCK_TAG = re.compile(rf"</?+(?ai:{_BLOCK_ELEMENTS})(?![\w-]){_ATTRIBUTES}>?")
_TAG = re.compile(rf"<[a-zA-Z/!?]{_ATTRIBUTES}>?")
_TITLE = re.compile(rf"<title(?![\w-]){_ATTRIBUTES}>?([^<]*)", re.IGNORECASE)
_ANCHOR = re.compile(rf"<a(\s{_ATTRIBUTES})", re.IGNORECASE)
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)|'([^']*)|(\S+))""", re.IGNORECASE)
# Eight significant digits already exceed the Unicode range, so further digits can be dropped.
_LONG_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class ConversionError(ValueError):
    """Raised when a payload cannot be converted to text. The message gives the reason."""


@dataclass(frozen=True)
class Response:
    """An HTTP response. Content without a status line is treated entirely as payload."""

    status_line: str
    headers: Fields
    named: dict[str, str]
    payload: bytes

    @classmethod
    def parse(cls, content: bytes) -> "Response":
        """Parse a raw response, decoding chunked transfer encoding if present."""
        if not content.startswith(b"HTTP/"):
            return cls("", [], fields_to_dict([]), content)
        head, *rest = _HEADER_END.split(content, 1)
        status_line, headers = parse_fields(head.decode("latin-1"))
        body = b"".join(rest)
        header_map = fields_to_dict(headers)
        is_chunked = "chunked" in header_map["transfer-encoding"].lower()
        return cls(
            status_line,
            headers,
            header_map,
            _decode_chunked(body) if is_chunked else body,
        )

    def decoded(self) -> str | None:
        """Return the payload as text, or None if conversion fails."""
        with suppress(ConversionError):
            return self.text()
        return None

    def text(self, max_bytes: int = MAX_BLOCK_BYTES) -> str:
        """Decompress the payload and decode it to text.

        The charset comes from the byte order mark, headers or markup, in that order, and defaults
        to UTF-8. Raises `ConversionError` if the content encoding is unsupported, the compressed
        data is corrupt, or the decompressed size exceeds `max_bytes`.
        """
        body = self.payload
        for encoding in reversed(self.named["content-encoding"].lower().split(",")):
            body = _decompress_body(body, encoding.strip(), max_bytes)
        if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
            return body.decode("utf-16", "replace")
        if not body.startswith(codecs.BOM_UTF8):
            for charset in _iter_declared_charsets(self.named["content-type"], body):
                with suppress(LookupError, ValueError):
                    return body.decode(charset, "replace")
        return body.decode("utf-8-sig", "replace")


@dataclass(frozen=True)
class Page:
    """A page's visible text (one line per block element), title and links."""

    text: str
    title: str | None
    links: list[str]

    @classmethod
    def parse(cls, markup: str) -> "Page":
        """Parse possibly malformed HTML, stripping comments, scripts and styles."""
        visible_markup = _HIDDEN_MARKUP.sub("", markup).replace("\n", " ")
        lines = _TAG.sub("", _BLOCK_TAG.sub("\n", visible_markup)).split("\n")
        title_match = _TITLE.search(visible_markup)
        href_matches = filter(None, map(_HREF.search, _ANCHOR.findall(visible_markup)))
        return cls(
            "\n".join(filter(None, map(_normalize_text, filter(None, lines)))),
            _normalize_text(title_match[1]) if title_match else None,
            [_unescape_html(match[match.lastindex]) for match in href_matches],
        )


def parse_fields(header: str) -> tuple[str, Fields]:
    """Return an HTTP or WARC header's first line and its fields in order, including duplicates."""
    first, *lines = _HEADER_FOLD.sub(" ", header.replace("\r", "")).split("\n")
    pairs = (line.partition(":") for line in lines)
    return first.strip(), [
        (name.strip(), value.strip()) for name, colon, value in pairs if colon
    ]


def fields_to_dict(fields: Fields) -> dict[str, str]:
    """Map each lowercased field name to its first value, defaulting to an empty string."""
    return defaultdict(str, {name.lower(): value for name, value in reversed(fields)})


def _iter_declared_charsets(content_type: str, body: bytes) -> Iterator[str]:
    """Yield the codec declared in the headers, then the one declared in the markup."""
    if header_codec := _resolve_codec(content_type):
        yield header_codec
    # A declaration readable as single-byte text rules out UTF-16 and UTF-32, so ignore those.
    markup_codec = _resolve_codec(body[:1024].decode("latin-1"))
    if markup_codec and not markup_codec.startswith(("utf-16", "utf-32")):
        yield markup_codec


def _resolve_codec(hint: str) -> str | None:
    if match := _CHARSET.search(hint):
        with suppress(LookupError):
            name = codecs.lookup(match[1]).name
            return (
                None if name in _EXCLUDED_CODECS else _CHARSET_SUPERSETS.get(name, name)
            )
    return None


def _unescape_html(text: str) -> str:
    """Unescape HTML, handling entities with thousands of digits that `html.unescape` fails on."""
    return html.unescape(_LONG_ENTITY.sub(r"&#\1", text)) if "&" in text else text


def _normalize_text(markup_free: str) -> str:
    """Unescape entities and collapse whitespace, with a fast path as most lines are already clean."""
    text = _unescape_html(markup_free)
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _decode_chunked(body: bytes) -> bytes:
    """The chunks joined. Some crawlers store them joined already and keep the header."""
    chunks, offset = [], 0
    while offset < len(body) and (size_match := _CHUNK_SIZE.match(body, offset)):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding in ("gzip", "x-gzip", "deflate"):
        # Try gzip or zlib framing first, then fall back to raw deflate.
        decoders = [
            _iter_zlib_chunks(body, wbits)
            for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS)
        ]
    elif encoding in _ARROW_CODECS:
        decoders = [_iter_arrow_chunks(body, _ARROW_CODECS[encoding])]
    else:
        raise ConversionError(f"unknown content encoding: {encoding}")
    for decoder in decoders:
        with suppress(zlib.error, OSError):
            chunks, size = [], 0
            for chunk in decoder:
                if (size := size + len(chunk)) > max_bytes:
                    raise ConversionError(
                        f"the payload inflates to over {max_bytes} bytes"
                    )
                chunks.append(chunk)
            return b"".join(chunks)
    raise ConversionError(f"broken content encoding: {encoding}")


def _iter_zlib_chunks(body: bytes, wbits: int) -> Iterator[bytes]:
    """Yield decompressed chunks from all gzip members. A truncated stream yields partial output."""
    while True:
        inflater = zlib.decompressobj(wbits)
        while not inflater.eof and (
            chunk := inflater.decompress(body, _DECOMPRESS_CHUNK_BYTES)
        ):
            yield chunk
            body = inflater.unconsumed_tail
        if not (body := inflater.unused_data).startswith(b"\x1f\x8b"):
            return


def _iter_arrow_chunks(body: bytes, codec: str) -> Iterator[bytes]:
    with pa.CompressedInputStream(pa.BufferReader(body), codec) as stream:
        while chunk := stream.read(_DECOMPRESS_CHUNK_BYTES):
            yield chunk
