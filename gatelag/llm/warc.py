"""Read and write web archives (WARC, ISO 28500).

Each record is a row with a `header`, holding the version line and named fields verbatim, and a
content `block`.
"""

import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from gatelag.llm.blocks import BLOCK_BYTES, Batches, rebatch_by_size
from gatelag.llm.files import repartition_by_file, open_file, write_file
from gatelag.sources import storage
from gatelag.sources.tables import read_table, write_table

# Target uncompressed size of each output file.
FILE_BYTES = 64 << 20
# A Spark row, including the header, must be smaller than 2 GiB.
MAX_BLOCK_BYTES = 2000 << 20

_RECORD_SCHEMA = pa.schema(
    {"header": pa.string(), "block": pa.binary(), "damage": pa.string()}
)
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_MAX_HEADER_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FRAMING = 31
_GZIP_LEVEL = 1


def field(name: str) -> str:
    """Return SQL that extracts a field's first value from the `header` column, or null."""
    pattern = rf"(?i)\n{name}:[ \t]*([^\r\n]*)"
    return f"nullif(rtrim(regexp_extract(header, r'{pattern}', 1)), '')"


def write_archives(
    records: DataFrame, location: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write records to `archives/*.warc.gz`, one gzip member each, and return the `manifest` table.

    No shuffle is needed. Rows with a null header are dropped, and null blocks are treated as empty.
    Rerunning overwrites the manifest, so files from earlier runs are ignored.
    """
    folder = storage.qualify_path(
        records.sparkSession, storage.join(location, "archives")
    )

    def write_partition(batches: Batches) -> Batches:
        for file_index, batch in enumerate(
            rebatch_by_size(batches, "record", file_bytes)
        ):
            members = (
                zlib.compress(record.as_buffer(), _GZIP_LEVEL, _GZIP_FRAMING)
                for record in batch["record"]
            )
            name = write_file(folder, file_index, ".warc.gz", b"".join(members))
            yield pa.record_batch({"name": [name], "records": [len(batch)]})

    separator = "X'0D0A0D0A'"
    serialized = records.where("header IS NOT NULL").selectExpr(
        f"concat(binary(header), {separator}, coalesce(block, X''), {separator}) AS record"
    )
    manifest = serialized.mapInArrow(write_partition, "name string, records bigint")
    return write_table(manifest, storage.join(location, "manifest"))


def read_archives(
    spark: SparkSession, location: str, max_block_bytes: int = MAX_BLOCK_BYTES
) -> DataFrame:
    """Read `write_archives` output, or any plain or gzipped WARC files in a directory or glob.

    Each file is streamed by one task. A truncated or corrupt file yields its records up to the
    error, followed by one row with a null header and the error message in `damage`. A record larger
    than `max_block_bytes` is also replaced by an error row, and reading continues.
    """
    manifest_path = storage.join(location, "manifest")
    if storage.exists(spark, manifest_path):
        folder = storage.qualify_path(spark, storage.join(location, "archives"))
        path = concat(lit(f"{folder}/"), "name")
        files = read_table(spark, manifest_path).select(path.alias("path"))
    else:
        storage.require_exists(spark, location, "web archive")
        files = spark.read.format("binaryFile").load(location).select("path")
    read_partition = partial(_read_files, max_block_bytes=max_block_bytes)
    return repartition_by_file(files).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_files(batches: Batches, max_block_bytes: int) -> Batches:
    buffer, buffer_size = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for record in _read_file(path, max_block_bytes):
            buffer.append(record)
            buffer_size += sum(map(len, record.values()))
            if buffer_size >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _read_file(path: str, max_block_bytes: int) -> Iterator[dict]:
    with open_file(path) as file:
        stream = io.BufferedReader(file)
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = io.BufferedReader(_MultiMemberGzipReader(stream))
        try:
            while header := _read_next_header(stream):
                length_match = _CONTENT_LENGTH.search(header)
                if not header.startswith(b"WARC/") or not length_match:
                    raise ValueError("a record lacks its version or its length")
                fields, size = header.decode(errors="replace"), int(length_match[1])
                if size <= max_block_bytes:
                    yield {
                        "header": fields,
                        "block": b"".join(_read_chunks(stream, size)),
                    }
                else:
                    skipped = sum(map(len, _read_chunks(stream, size)))
                    yield {
                        "damage": f"{path}: a record of {skipped} bytes is too long: {fields}"
                    }
        except (ValueError, EOFError, zlib.error) as error:
            yield {"damage": f"{path}: {error}"}


def _read_chunks(stream: BinaryIO, size: int) -> Iterator[bytes]:
    """Yield the next `size` bytes in chunks, so a corrupt size cannot cause a huge allocation."""
    while size:
        if not (chunk := stream.read(min(size, BLOCK_BYTES))):
            raise EOFError("the last record is cut short")
        size -= len(chunk)
        yield chunk


class _MultiMemberGzipReader(io.RawIOBase):
    """Reader for concatenated gzip members. `GzipFile` takes twice as long on small members."""

    def __init__(self, compressed: BinaryIO) -> None:
        self._compressed = compressed
        self._pending = b""
        self._member = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while pending := self._pending or self._compressed.read(io.DEFAULT_BUFFER_SIZE):
            member = self._member or zlib.decompressobj(_GZIP_FRAMING)
            content = member.decompress(pending, len(buffer))
            self._pending = member.unused_data if member.eof else member.unconsumed_tail
            self._member = None if member.eof else member
            if content:
                buffer[: len(content)] = content
                return len(content)
        if self._member:
            raise EOFError("the last gzip member is cut short")
        return 0


def _read_next_header(stream: BinaryIO) -> bytes:
    """Skip leading blank lines and read up to the next blank line. Return empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line not in (b"\r\n", b"\n"):
            header += line
        elif header:
            break
        if len(header) > _MAX_HEADER_BYTES:
            raise ValueError("a header does not end")
    return bytes(header.rstrip(b"\r\n"))
