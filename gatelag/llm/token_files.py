"""Write a corpus as token id files that support random access to any token.

An output location contains the `tokens` directory and the `manifest` Parquet table, which lists the
active files: their `name`, `documents`, `tokens`, and `first_token` offset within the corpus.

A file consists of the 8-byte magic `TOKDAC01`, the document count (uint64), the document ids
(int64), a null mask (one byte per id, 1 for null), the documents' token offsets within the file
(uint32), and the tokens as directly addressable codes. Every section is little-endian and padded to
a multiple of eight bytes.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64

from gatelag.llm.addressable_codes import (
    CHUNK_BITS,
    AddressableCodes,
    BufferReader,
    padded,
)
from gatelag.llm.blocks import Batches, rebatch_by_size, bytes_to_texts
from gatelag.llm.documents import TEXT
from gatelag.llm.files import repartition_by_file, open_file, write_file
from gatelag.llm.shuffles import with_prefix_sums
from gatelag.llm.tokenizing import BlockEncoder
from gatelag.sources import storage
from gatelag.sources.tables import read_table, write_table
from gatelag.sources.workspace import checkpoint

# Approximate amount of input text per token file.
FILE_TEXT_BYTES = 20 << 20

_MAGIC = b"TOKDAC01"
_TOKENS_PER_READ = 1 << 19
# Positions are matched to files with an equi-join on segments of this many tokens.
_TOKENS_PER_SEGMENT = 1 << 20


@dataclass(frozen=True)
class _TokenFile:
    doc_ids: pa.Array
    offsets: np.ndarray
    codes: AddressableCodes

    def to_bytes(self) -> bytes:
        null_mask = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        doc_ids = self.doc_ids.fill_null(0).to_numpy().astype("<i8")
        num_docs = np.array([len(doc_ids)], "<u8")
        doc_index = padded(num_docs, doc_ids, null_mask, self.offsets.astype("<u4"))
        return _MAGIC + doc_index + self.codes.to_bytes()


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    chunk_bits: Sequence[int] = CHUNK_BITS,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, write them in id order and return the manifest.

    `tokenizer_file` is the path to a `tokenizers` JSON file on the driver. Rerunning overwrites the
    manifest, so files from earlier runs are ignored.

    Null text is treated as empty and produces only the end id. Null ids sort last. Rows with
    duplicate ids are all written, ordered by a hash of their text. Empty input produces an empty
    manifest. Only the `doc_id` and `text` columns are read.
    """
    spark = documents.sparkSession
    folder = _get_tokens_dir(spark, location)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_partition(batches: Batches) -> Batches:
        encoder = BlockEncoder(tokenizer_json.value)
        partition_id = TaskContext.get().partitionId()
        for file_index, block in enumerate(
            rebatch_by_size(batches, size=file_text_bytes)
        ):
            ids, offsets = encoder.encode(block["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            codes = AddressableCodes.encode(ids, chunk_bits)
            file = _TokenFile(block["doc_id"], offsets + np.arange(len(offsets)), codes)
            name = write_file(folder, file_index, ".dac", file.to_bytes())
            counts = {"documents": len(block), "tokens": len(ids)}
            file_info = {"part": partition_id, "number": file_index, "name": name}
            yield pa.RecordBatch.from_pylist([file_info | counts])

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT} AS text", "spark_partition_id() AS origin"
    ).withColumn("content", xxhash64("text"))
    # The extra sort keys let range partitioning split rows with the same id, even exact duplicates.
    sort_keys = [asc_nulls_last("doc_id"), "content", "origin"]
    sorted_df = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    schema = "part bigint, number bigint, name string, documents bigint, tokens bigint"
    written_files = checkpoint(sorted_df.mapInArrow(write_partition, schema))
    manifest = with_prefix_sums(written_files, ["part", "number"], first_token="tokens")
    return write_table(
        manifest.drop("part", "number"), storage.join(location, "manifest")
    )


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return each stored document's `doc_id`, first token position (`start`) and token `ids`.

    The ids are packed into a binary column as little-endian uint32 values and include the end id.
    """
    folder = _get_tokens_dir(spark, location)

    def read_partition(batches: Batches) -> Batches:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with _open_token_file(folder, entry["name"]) as file:
                starts = np.unique(
                    file.offsets[:-1] // _TOKENS_PER_READ, return_index=True
                )[1]
                for start, end in zip(
                    starts, [*starts[1:], len(file.doc_ids)], strict=True
                ):
                    offsets = file.offsets[start : end + 1]
                    ids = file.codes.between(offsets[0], offsets[-1]).astype(
                        "<u4", copy=False
                    )
                    packed_ids = bytes_to_texts(
                        ids.view(np.uint8), 4 * (offsets - offsets[0])
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": file.doc_ids[start:end],
                            "start": entry["first_token"] + offsets[:-1],
                            "ids": packed_ids.view(pa.binary()),
                        }
                    )

    files = repartition_by_file(_read_manifest(spark, location))
    return files.mapInArrow(read_partition, "doc_id bigint, start bigint, ids binary")


def read_tokens(positions: DataFrame, location: str) -> DataFrame:
    """Look up the `token_id` at each corpus `position`, dropping null or out-of-range positions."""
    spark = positions.sparkSession
    folder = _get_tokens_dir(spark, location)

    def lookup_tokens(batches: Batches) -> Batches:
        for batch in batches:
            for name in batch["name"].unique():
                file_requests = batch.filter(pc.equal(batch["name"], name))
                with _open_token_file(folder, name.as_py()) as file:
                    ids = file.codes.at(file_requests["place"].to_numpy()).astype(
                        np.int64
                    )
                yield pa.record_batch(
                    {"position": file_requests["position"], "token_id": ids}
                )

    size = _TOKENS_PER_SEGMENT
    segment_expr = f"explode(sequence(first_token div {size}, (first_token + tokens - 1) div {size}))"
    files = _read_manifest(spark, location).selectExpr(
        "*", f"{segment_expr} AS stretch"
    )
    requests = positions.selectExpr(
        "bigint(position) AS position", f"position div {size} AS stretch"
    )
    matched = requests.join(files, "stretch").filter(
        "position - first_token BETWEEN 0 AND tokens - 1"
    )
    file_offsets = matched.selectExpr(
        "position", "name", "position - first_token AS place"
    )
    sorted_df = file_offsets.repartitionByRange("position").sortWithinPartitions(
        "position"
    )
    return sorted_df.mapInArrow(lookup_tokens, "position bigint, token_id bigint")


@contextmanager
def _open_token_file(folder: str, name: str) -> Iterator[_TokenFile]:
    with open_file(f"{folder}/{name}") as file:
        reader = BufferReader(file.read_buffer())
        if reader.read("u1", len(_MAGIC)).tobytes() != _MAGIC:
            raise ValueError(f"{name} is not a token file")
        num_docs = int(reader.read("<u8", 1)[0])
        doc_ids = pa.array(
            reader.read("<i8", num_docs).copy(), mask=reader.read("?", num_docs)
        )
        offsets = reader.read("<u4", num_docs + 1).astype(np.int64)
        yield _TokenFile(doc_ids, offsets, AddressableCodes.read(reader))


def _get_tokens_dir(spark: SparkSession, location: str) -> str:
    return storage.qualify_path(spark, storage.join(location, "tokens"))


def _read_manifest(spark: SparkSession, location: str) -> DataFrame:
    return read_table(
        spark, storage.join(location, "manifest"), "manifest of token files"
    )
