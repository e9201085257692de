"""Quality selection by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted on hashed word unigrams and bigrams: one on the target text and
one on the full raw corpus. A document's importance weight is the ratio of its probabilities under
the two models. Adding Gumbel noise to the log weights and taking the top k samples k documents
without replacement, in proportion to their weights.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    desc,
    expr,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from gatelag.llm.blocks import Batches, rebatch_by_size, split_words, iter_text_blocks
from gatelag.operators.frames import aggregate, with_columns
from gatelag.operators.ranking import number_rows
from gatelag.sources.workspace import checkpoint

# Maximum number of positively labelled documents used to fit the target model.
MAX_TARGET_DOCUMENTS = 1_000_000

# Log ratios are rounded to multiples of this step so that their sums are exact in any order.
_RATIO_STEP = 2.0**-16


@dataclass(frozen=True)
class ResamplingSettings:
    """Importance resampling settings. N-grams are hashed into 2 ** `bucket_bits` buckets.

    Weights are normalised to a fixed length of `passage_ngrams` n-grams. Without normalisation,
    they would rank documents by length rather than by content.
    """

    bucket_bits: int = 16
    passage_ngrams: int = 256
    seed: int = 42


@dataclass(frozen=True)
class Resampler:
    """A fitted resampler holding the target-to-raw log probability ratio of each bucket.

    Null or blank texts have weight 0 and are sampled last. Ties are broken by ascending id, nulls
    first. Empty input returns no rows. Columns other than `doc_id` and `text` are not read.
    """

    log_ratios: Broadcast
    settings: ResamplingSettings

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        target: DataFrame,
        settings: ResamplingSettings = ResamplingSettings(),
    ) -> "Resampler":
        """Fit the raw and target n-gram models on their full inputs.

        The target model is smoothed towards the raw model, so documents are not penalised for
        n-grams missing from a small target set. An empty target gives all documents equal weight.
        """
        bucket_bits = settings.bucket_bits
        counts = _count_ngrams_by_bucket(raw, bucket_bits).selectExpr(
            "bucket", "n AS raw", "0L AS target"
        )
        counts = counts.union(
            _count_ngrams_by_bucket(target, bucket_bits).selectExpr("bucket", "0L", "n")
        )
        totals = aggregate(
            counts, ["bucket"], raw="sum(raw)", target="sum(target)"
        ).toArrow()
        raw_counts, target_counts = (
            np.bincount(totals["bucket"], totals[name], 1 << bucket_bits)
            for name in ("raw", "target")
        )
        raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
        smoothed_counts = target_counts + len(target_counts) * raw_probs
        log_ratios = np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)
        rounded = np.round(log_ratios / _RATIO_STEP) * _RATIO_STEP
        return cls(raw.sparkSession.sparkContext.broadcast(rounded), settings)

    def draw(self, documents: DataFrame, fraction: float) -> DataFrame:
        """Flag a weighted sample of `fraction` of the documents, rounded to a whole row count.

        Returns every row, including duplicates, with `doc_id`, `kept`, `log_weight`, `gumbel_key`
        (the log weight plus noise) and a one-based `draw_rank`.
        """
        if not 0 <= fraction <= 1:
            raise ValueError(
                f"The share to keep must lie between 0 and 1, not {fraction}"
            )
        keyed = self._keyed(documents).drop("document")
        keyed = checkpoint(with_columns(keyed, arrival="monotonically_increasing_id()"))
        ranked = number_rows(
            keyed, [], [desc("gumbel_key"), "doc_id", "arrival"], "draw_rank"
        )
        kept_expr = f"draw_rank <= {round(fraction * keyed.count())} AS kept"
        return ranked.selectExpr(
            "doc_id", kept_expr, "log_weight", "gumbel_key", "draw_rank"
        )

    def select(self, documents: DataFrame, fraction: float) -> DataFrame:
        """Return the documents sampled by `draw`, with all columns.

        Keys are recomputed and compared with the last sampled key to avoid shuffling text.
        Duplicates of the last sampled row are also retained.
        """
        sort_key = "struct(-gumbel_key AS key, doc_id)"
        cutoff_df = aggregate(
            self.draw(documents, fraction).filter("kept"), last=f"max({sort_key})"
        )
        cutoff = cutoff_df.first().last
        if cutoff is None:
            return documents.limit(0)
        cutoff_id = lit(cutoff.doc_id).cast(
            documents.select("doc_id").schema[0].dataType
        )
        cutoff_key = struct(lit(cutoff.key).alias("key"), cutoff_id.alias("doc_id"))
        return (
            self._keyed(documents)
            .filter(expr(sort_key) <= cutoff_key)
            .select("document.*")
        )

    def _keyed(self, documents: DataFrame) -> DataFrame:
        log_ratios = self.log_ratios
        settings = self.settings

        @arrow_udf("double")
        def log_weight(texts: pa.Array) -> pa.Array:
            block_weights = [
                _compute_log_weights(block, log_ratios.value, settings)
                for block in iter_text_blocks(texts)
            ]
            return pa.array(np.concatenate(block_weights))

        random_bits = f"shiftrightunsigned(xxhash64({settings.seed}, doc_id, text), 12)"
        weighted = documents.select(
            struct("*").alias("document"),
            "doc_id",
            log_weight("text").alias("log_weight"),
            expr(f"({random_bits} + 0.5D) / {1 << 52}D AS uniform"),
        )
        return with_columns(weighted, gumbel_key="log_weight - ln(-ln(uniform))").drop(
            "uniform"
        )


def build_target_from_labels(
    documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TARGET_DOCUMENTS
) -> tuple[DataFrame, float]:
    """Return the target documents and the positive rate from labels (`doc_id`, `quality`).

    The target is a hash-based sample of at most `max_documents` documents with quality 1. The
    positive rate is the fraction of labelled documents with quality 1, or 1 if none are labelled.
    Null labels are ignored, and the lowest label is used when a document has several.
    """
    doc_ids = documents.select("doc_id").distinct()
    valid_labels = (
        labels.select("doc_id", "quality")
        .filter("quality IS NOT NULL")
        .join(doc_ids, "doc_id")
    )
    doc_labels = checkpoint(
        aggregate(valid_labels, ["doc_id"], good="min(int(quality = 1))")
    )
    positive_rate = aggregate(doc_labels, share="coalesce(avg(good), 1D)").first().share
    positive_ids = doc_labels.filter("good = 1").select("doc_id")
    sampled_ids = positive_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    return (
        documents.select("doc_id", "text").join(
            broadcast(sampled_ids), "doc_id", "semi"
        ),
        positive_rate,
    )


def _count_ngrams_by_bucket(documents: DataFrame, bucket_bits: int) -> DataFrame:
    def count_ngrams(batches: Batches) -> Batches:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for block in rebatch_by_size(batches):
            counts += np.bincount(
                _hash_ngrams(block["text"], bucket_bits)[0], minlength=len(counts)
            )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    return documents.select("text").mapInArrow(count_ngrams, "bucket bigint, n bigint")


def _compute_log_weights(
    texts: pa.Array, log_ratios: np.ndarray, settings: ResamplingSettings
) -> np.ndarray:
    buckets, row_indices = _hash_ngrams(texts, settings.bucket_bits)
    ngram_counts = np.bincount(row_indices, minlength=len(texts))
    means = np.bincount(row_indices, log_ratios[buckets], len(texts)) / np.maximum(
        ngram_counts, 1
    )
    return np.where(ngram_counts > 0, settings.passage_ngrams * means, -np.inf)


def _hash_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and row index of each unigram and bigram, keeping case and punctuation."""
    words, row_indices = split_words(texts)
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    same_row = row_indices[1:] == row_indices[:-1]
    # Hash differences map every consecutive repeat to bucket 0, capturing repetition of any word.
    bigram_hashes = np.diff(word_hashes)[same_row]
    buckets = np.concatenate([word_hashes, bigram_hashes]) >> np.uint64(
        64 - bucket_bits
    )
    return buckets.view(np.int64), np.concatenate(
        [row_indices, row_indices[1:][same_row]]
    )
