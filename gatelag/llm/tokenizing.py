"""Encode blocks of texts using the `tokenizers` library."""

import json
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gatelag.llm.blocks import (
    bytes_of,
    is_whitespace,
    lengths_to_offsets,
    iter_text_blocks,
    bytes_to_texts,
)

_BYTES_PER_CALL = 1 << 18


class BlockEncoder:
    """Batch encoder with the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Byte-level BPE never merges a word with the whitespace or punctuation that follows it. Texts are
    split at those boundaries and each distinct piece in a block is encoded once, which is several
    times faster. Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._marks = _build_split_table(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = bytes_of(texts)
        split_mask = np.zeros(len(data) + 1, bool)
        if self._marks is not None:
            split_mask[1:-1] = self._ends_of_words(data)
        split_mask[offsets] = True
        boundaries = np.flatnonzero(split_mask)
        pieces = bytes_to_texts(data, boundaries).dictionary_encode()
        encoded = self._encode_each(pieces.dictionary).take(pieces.indices)
        token_offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return encoded.values.to_numpy(), token_offsets.astype(np.int64)

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        ids = [np.empty(0, np.uint32)]
        lengths = [np.empty(0, np.int64)]
        for block in iter_text_blocks(pieces, _BYTES_PER_CALL):
            words = block.to_numpy(zero_copy_only=False).tolist()
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(block))
            )
        offsets = lengths_to_offsets(np.concatenate(lengths)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))

    def _ends_of_words(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte after the first, whether splitting before it preserves the ids."""
        is_space = is_whitespace(data)
        # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1-E3.
        maybe_space = is_space.copy()
        maybe_space[1:] |= data[:-1] == 0xC2
        maybe_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
        lowercased = data[:-1] | 0x20
        after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        is_punctuation = np.frombuffer(data[1:].tobytes().translate(self._marks), bool)
        return (is_space[1:] & ~maybe_space[:-1]) | (is_punctuation & after_letter)


def _build_split_table(config: dict) -> bytes | None:
    """Return a lookup table of punctuation not in any added token, or None if no split is safe."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    reserved_chars = set("".join(token["content"] for token in added_tokens))
    is_plain_byte_level = (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not reserved_chars & set(string.whitespace)
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )
    split_chars = set(string.punctuation) - reserved_chars
    return (
        bytes(chr(byte) in split_chars for byte in range(256))
        if is_plain_byte_level
        else None
    )
