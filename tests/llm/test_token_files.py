"""Tests for tokenization, directly addressable codes and token files."""

import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from gatelag.llm.addressable_codes import AddressableCodes, BufferReader
from gatelag.llm.token_files import read_documents, read_tokens, write_token_files
from gatelag.llm.tokenizing import BlockEncoder
from gatelag.operators.frames import create_small_frame
from tests.llm.brute_force import nulls_last_key
from tests.llm.made_up import make_edge_case_rows, documents, generate_text


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, path):
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def signed_hash(text):
    return int.from_bytes(xxh64_digest((text or "").encode(), 42), signed=True)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_block_encoder_matches_reference_tokenizer(name):
    fragments = [*" \n\t\r\x0b\x1c\x85    　'.,!<|_1é€語😀Z", "  ", "'s", "ll"]
    fragments += ["word", " the", "<|endoftext|>"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6000)]
    path = get_tokenizer_path(name)
    ids, offsets = BlockEncoder(Path(path).read_text(encoding="utf-8")).encode(
        pa.array(texts)
    )
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, path)


@pytest.mark.parametrize("chunk_bits", [(8, 4), (8,), (1, 2)])
@pytest.mark.parametrize("count", [0, 1, 511, 512, 5000])
def test_codes_support_random_access_and_range_reads(chunk_bits, count):
    rng = np.random.default_rng(count)
    ids = (rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)).astype(
        np.uint32
    )
    codes = AddressableCodes.read(
        BufferReader(AddressableCodes.encode(ids, chunk_bits).to_bytes())
    )
    positions = rng.permutation(count)
    assert np.array_equal(codes.at(positions), ids[positions])
    for start, stop in [
        (0, count),
        *np.sort(rng.integers(0, count + 1, (20, 2))).tolist(),
    ]:
        assert np.array_equal(codes.between(start, stop), ids[start:stop])


def test_codes_average_under_two_bytes_per_token():
    (ids,) = reference_token_ids([generate_text(0, 20_000)], get_tokenizer_path())
    assert len(AddressableCodes.encode(np.array(ids)).to_bytes()) < 2 * len(ids)


def test_token_files_support_sequential_and_random_access(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((i, generate_text(i, 100)) for i in range(200, 0, -1)),
    ]
    sorted_rows = sorted(
        rows, key=lambda row: (nulls_last_key(row[0]), signed_hash(row[1]))
    )
    expected_ids = [
        [*ids, 7]
        for ids in reference_token_ids(
            [row[1] or "" for row in sorted_rows], get_tokenizer_path()
        )
    ]
    output_path = str(tmp_path / "token files")
    write_token_files(
        documents(spark, [(1, None)]), output_path, get_tokenizer_path(), 7
    )
    manifest = write_token_files(
        documents(spark, rows),
        output_path,
        get_tokenizer_path(),
        7,
        file_text_bytes=40_000,
    )
    assert manifest.count() > 2

    actual = sorted(
        read_documents(spark, output_path).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [row[0] for row in sorted_rows]
    assert [row.start for row in actual] == [
        0,
        *accumulate(map(len, expected_ids[:-1])),
    ]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected_ids

    tokens = [token for ids in expected_ids for token in ids]
    positions = sorted(
        [0, 0, len(tokens) - 1, *random.Random(0).sample(range(len(tokens)), 500)]
    )
    positions_df = create_small_frame(
        spark, zip([*positions, -1, len(tokens), None]), "position bigint"
    )
    assert sorted(read_tokens(positions_df, output_path).collect()) == [
        (i, tokens[i]) for i in positions
    ]
