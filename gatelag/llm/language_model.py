"""Score texts with a variable-order language model trained on the corpus.

Texts are split on ASCII whitespace, with ASCII letters lowercased and an end token appended. A
probabilistic suffix tree predicts each token. Every word has its own symbol: frequent words use
their rank, which is more compact, and the rest use a 64-bit hash of all their bytes. The empty
context uses unigram counts with add-one smoothing, reserving one count for unknown words.

The vocabulary and the tree use exact counts and remain distributed tables.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from gatelag.llm.blocks import Batches, rebatch_by_size, split_words
from gatelag.llm.documents import TEXT
from gatelag.llm.shuffles import materialize
from gatelag.llm.suffix_tree import (
    END_SYMBOL,
    ENCODED_TEXT_SCHEMA,
    SuffixTree,
    TreeSettings,
    fit_tree,
    to_encoded_row,
)
from gatelag.llm.tree_scoring import (
    MAX_BROADCAST_COUNTS,
    get_top_counts,
    map_probabilities,
)
from gatelag.operators.frames import aggregate
from gatelag.sources import storage, workspace

# Cannot collide with a real word, because words are lowercased.
END_TOKEN = "END"

_MOST_RANKED_WORDS = 1_000_000
_MAX_BUFFERED_WORDS = 1 << 20
_ENCODED_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A suffix tree and its `vocabulary` (`word`, `hash`, `n`), with total and distinct counts.

    `ranked` holds the hashes of the frequent words that are encoded by rank.
    """

    vocabulary: DataFrame
    token_count: int
    word_count: int
    ranked: pd.Index
    tree: SuffixTree

    @classmethod
    def fit(
        cls, documents: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> "LanguageModel":
        """Train on all tokens of all rows, including duplicates. Null texts count as empty."""
        spark = documents.sparkSession
        texts = documents.selectExpr(f"{TEXT} AS text")
        partial_counts = texts.mapInArrow(
            _count_words, "word string, hash bigint, n bigint"
        )
        vocabulary = materialize(
            aggregate(partial_counts, ["word", "hash"], n="sum(n)"), "vocabulary"
        )
        token_count, word_count = aggregate(
            vocabulary, n="coalesce(sum(n), 0)", words="count(*)"
        ).first()

        top_words = get_top_counts(vocabulary.drop("word"), _MOST_RANKED_WORDS)
        top_words = top_words.sort_by([("n", "descending"), ("hash", "ascending")])
        ranked_hashes = pd.Index(
            np.append(_hashes(pa.array([END_TOKEN])), top_words["hash"])
        ).unique()
        broadcast_ranks = spark.sparkContext.broadcast(ranked_hashes)

        def encode_words(batches: Batches) -> Batches:
            for batch in batches:
                symbols = words_to_symbols(batch["word"], broadcast_ranks.value)
                yield pa.record_batch({"symbol": symbols, "n": batch["n"]})

        def encode_blocks(batches: Batches) -> Batches:
            for block in _iter_task_blocks(batches):
                yield pa.record_batch(
                    _encode_texts(block["text"], broadcast_ranks.value)
                )

        root_counts = materialize(
            vocabulary.mapInArrow(encode_words, "symbol bigint, n bigint"),
            "root-counts",
        )
        with storage.temporary_folder(spark, workspace.root(spark)) as temp_dir:
            symbols = materialize(
                texts.mapInArrow(encode_blocks, ENCODED_TEXT_SCHEMA),
                "symbols",
                temp_dir,
            )
            return cls(
                vocabulary,
                token_count,
                word_count,
                ranked_hashes,
                fit_tree(symbols, root_counts, token_count, settings),
            )

    def score(
        self, documents: DataFrame, broadcast_counts: int = MAX_BROADCAST_COUNTS
    ) -> DataFrame:
        """Score each document. `broadcast_counts` affects the query plan but not the result.

        Returns one row per document: `doc_id`, `n_tokens`, the in-vocabulary token count `n_known`,
        and the log10 probability under this model (`score`) and under an add-one unigram model
        (`base_score`).

        A null or blank text consists of just the end token. Rows with null or duplicate ids are
        each scored separately. Empty input yields no rows. Other columns are not read.
        """
        unigram_total = self.token_count + self.word_count + 1
        # Even a model trained on no data must distinguish the end token from an unknown word.
        root_weight = max(2, unigram_total)
        broadcast_ranks = documents.sparkSession.sparkContext.broadcast(self.ranked)

        def encode_blocks(batches: Batches) -> Batches:
            for block in _iter_task_blocks(batches):
                doc_ids = pa.ListArray.from_arrays([0, len(block)], block["doc_id"])
                yield pa.record_batch(
                    {
                        **_encode_texts(block["text"], broadcast_ranks.value),
                        "doc_ids": doc_ids,
                    }
                )

        def aggregate_by_document(
            block: pa.Table,
            symbols: np.ndarray,
            counts: np.ndarray,
            probabilities: np.ndarray,
        ) -> pa.Table:
            is_end = symbols == END_SYMBOL
            row_indices = np.cumsum(is_end) - is_end
            return pa.table(
                {
                    "doc_id": pc.list_flatten(block["doc_ids"]),
                    "n_tokens": np.bincount(row_indices),
                    "n_known": np.bincount(row_indices, counts > 0).astype(np.int64),
                    "base_score": np.bincount(
                        row_indices, np.log10((counts + 1) / unigram_total)
                    ),
                    "score": np.bincount(row_indices, np.log10(probabilities)),
                }
            )

        texts = documents.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
        symbols = texts.mapInArrow(
            encode_blocks, f"{ENCODED_TEXT_SCHEMA}, doc_ids array<bigint>"
        )
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
        return map_probabilities(
            symbols,
            self.tree,
            root_weight,
            aggregate_by_document,
            schema,
            broadcast_counts,
        )


def words_to_symbols(words: pa.Array, ranked_hashes: pd.Index) -> np.ndarray:
    """Encode each word as its rank, or as its hash if it is unranked.

    The end token is ranked first, so it maps to `END_SYMBOL`.
    """
    hashes = _hashes(words)
    ranks = ranked_hashes.get_indexer(hashes)
    return np.where(ranks >= 0, ranks, hashes)


def _iter_task_blocks(batches: Batches) -> Batches:
    """Rebatch a task's input, then free unused Arrow memory for the worker's later NumPy tasks."""
    yield from rebatch_by_size(batches, size=_ENCODED_BLOCK_BYTES)
    pa.default_memory_pool().release_unused()


def _hashes(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words)
    ).view(np.int64)


def _encode_texts(texts: pa.Array, ranked_hashes: pd.Index) -> dict[str, list]:
    distinct_tokens, indices = _tokens(texts)
    return to_encoded_row(words_to_symbols(distinct_tokens, ranked_hashes)[indices])


def _count_words(batches: Batches) -> Batches:
    buffer = []

    def merge_counts() -> pa.RecordBatch:
        words, counts = pa.concat_arrays(buffer).flatten()
        encoded = words.dictionary_encode()
        sums = np.bincount(encoded.indices, counts).astype(np.int64)
        return pa.record_batch(
            {"word": encoded.dictionary, "hash": _hashes(encoded.dictionary), "n": sums}
        )

    for block in _iter_task_blocks(batches):
        distinct_tokens, indices = _tokens(block["text"])
        buffer.append(
            pa.StructArray.from_arrays(
                [distinct_tokens, np.bincount(indices)], ["word", "n"]
            )
        )
        if sum(map(len, buffer)) >= _MAX_BUFFERED_WORDS:
            yield merge_counts()
            buffer = []
    if buffer:
        yield merge_counts()


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts and return the distinct tokens and each token's dictionary index."""
    lowercased = pc.ascii_lower(texts.cast(pa.string()))
    tokens, _ = split_words(pc.binary_join_element_wise(lowercased, END_TOKEN, " "))
    encoded = tokens.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
