"""Mix data sources to target weights using weighted fair queueing (Demers et al., 1989).

Each source is a queue of shuffled documents, repeated once per allowed epoch. A document's virtual
finish time is the queue's cumulative word count through that document, divided by the source
weight. All queues are range-sorted together by finish time and truncated at the word budget. Every
prefix of the mix therefore preserves the source proportions, and an exhausted source's unused
allocation is redistributed to the others.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, expr
from pyspark.sql.types import LongType

from gatelag.llm.blocks import bytes_of, iter_text_blocks, find_word_starts
from gatelag.llm.documents import join_decisions, row_key, with_occurrence_number
from gatelag.llm.shuffles import array_literal, with_prefix_sums
from gatelag.operators.frames import (
    aggregate,
    join_lookup,
    create_small_frame,
    with_columns,
)
from gatelag.sources.workspace import checkpoint

# Null-safe join key that sorts sources by code point, nulls last.
_QUEUE_KEY_EXPR = "struct(source IS NULL AS unnamed, string(source) AS source) AS queue"
_ROW_KEY = row_key("source")


@dataclass(frozen=True)
class MixSettings:
    """Source weights and size limits for a mix.

    The word budget is `budget_share` times the corpus word count. Each document appears at most
    `max_epochs` times.

    `weights` maps sources to weights; unlisted sources default to 0. If it is a sequence, weights
    are assigned round-robin to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 42

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or not all(
            0 <= value < math.inf for value in (*values, self.budget_share)
        ):
            raise ValueError(
                "A mix needs weights and a budget, all finite and not negative"
            )
        if self.max_epochs < 1:
            raise ValueError("A mix needs at least one epoch")


def plan_mix(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute how many times, and at which positions, each document appears in the mix.

    Returns one row per document: `doc_id`, `size` (word count, split on ASCII whitespace), the
    source's `source_size` and `target`, `taken` (words contributed), `source`, zero-based
    `positions` in the mix, `row_key` and `occurrence`. Documents are never split; the last one is
    included if at least half of it fits the budget. The result is independent of partitioning.

    A null source is treated as a separate source. Null or blank texts have size 0 and are never
    selected. Duplicate rows and null ids are queued normally. Ties in finish time are broken by
    source. Empty input returns no rows. Other columns are not read.
    """
    word_count = arrow_udf(_count_words, LongType())("text")
    sized = documents.select(
        expr(_ROW_KEY), expr(_QUEUE_KEY_EXPR), word_count.alias("size")
    )
    shuffle_key = f"xxhash64({settings.seed}, row_key, occurrence)"
    sized = with_columns(with_occurrence_number(sized), draw=shuffle_key)
    sources = checkpoint(_compute_source_weights(sized, settings.weights))
    totals = aggregate(sources, words="sum(source_size)", weight="sum(weight)").first()
    budget = settings.budget_share * (totals.words or 0)
    end_time = _compute_virtual_end_time(
        sources, budget, totals.weight or 0, settings.max_epochs
    )

    shuffled = with_prefix_sums(
        sized, ["queue", "draw"], words_before="size", entry="1"
    )
    epochs_expr = (
        f"if(size > 0 AND weight > 0, sequence(0, {settings.max_epochs - 1}), NULL)"
    )
    queued = join_lookup(shuffled, sources, "queue", salt_by="entry").selectExpr(
        "*", f"explode_outer({epochs_expr}) AS epoch"
    )
    cumulative_words = "epoch * source_size + words_before - source_start + size"
    scheduled = with_columns(queued, finish=f"try_divide({cumulative_words}, weight)")
    order_by = [asc_nulls_last("finish"), "entry"]
    mixed = with_prefix_sums(scheduled, order_by, mixed_before="size", position="1")

    within_budget = (
        f"finish IS NOT NULL AND mixed_before + size / 2 <= {float(budget)!r}D"
    )
    per_document = aggregate(
        mixed,
        ["entry", "row_key", "occurrence", "queue", "size", "source_size", "weight"],
        positions=f"sort_array(collect_list(position) FILTER (WHERE {within_budget}))",
    )
    return per_document.selectExpr(
        "row_key.doc_id",
        "size",
        "source_size",
        f"least({settings.max_epochs}D * source_size, {end_time!r}D * weight) AS target",
        "size * size(positions) AS taken",
        "queue.source",
        "positions",
        "row_key",
        "occurrence",
    )


def mix_documents(
    documents: DataFrame,
    settings: MixSettings,
    position_column: str | None = "mix_position",
) -> DataFrame:
    """Apply `plan_mix`, returning one row with all columns per appearance of a document.

    The position in the mix is written to `position_column`, overwriting any existing column of that
    name. Pass None to omit it.
    """
    joined = join_decisions(
        documents, _ROW_KEY, plan_mix(documents, settings), "positions"
    )
    exploded = joined.selectExpr("document", "explode(decision) AS position")
    document = col("document")
    if position_column:
        document = document.withField(position_column, col("position"))
    return exploded.select(document.alias("document")).select("document.*")


def _compute_source_weights(
    document_sizes: DataFrame, weights: Mapping | Sequence
) -> DataFrame:
    """Return the `source_size`, word offset (`source_start`) and `weight` of each `queue`."""
    source_sizes = aggregate(document_sizes, ["queue"], source_size="sum(size)")
    sources = with_prefix_sums(
        source_sizes, ["queue"], source_start="source_size", turn="1"
    )
    if isinstance(weights, Mapping):
        weights_df = create_small_frame(
            document_sizes.sparkSession, weights.items(), "source string, weight double"
        )
        weighted = sources.join(
            weights_df.selectExpr(_QUEUE_KEY_EXPR, "weight"), "queue", "left"
        )
        return weighted.fillna(0.0, ["weight"]).drop("turn")
    weight_expr = f"{array_literal(weights, 'double')}[int(turn % {len(weights)})]"
    return with_columns(sources, weight=weight_expr).drop("turn")


def _compute_virtual_end_time(
    sources: DataFrame, budget: float, total_weight: float, max_epochs: int
) -> float:
    """Return the virtual time at which the budget runs out, treating documents as divisible.

    Each candidate time assumes that the first k sources are exhausted. A wrong k underestimates the
    end time, so the maximum over all candidates is the true value.
    """
    cumulative = with_prefix_sums(
        sources.filter("weight > 0"),
        [expr("source_size / weight"), "queue"],
        drained_words=f"{max_epochs} * source_size",
        drained_weight="weight",
    )
    remaining_weight = f"greatest({float(total_weight)!r}D - drained_weight, weight)"
    end_time_expr = (
        f"coalesce(max(({float(budget)!r}D - drained_words) / {remaining_weight}), 0D)"
    )
    return aggregate(cumulative, time=end_time_expr).first().time


def _count_words(texts: pa.Array) -> pa.Array:
    counts = [
        np.diff(np.searchsorted(find_word_starts(data, offsets), offsets))
        for data, offsets in map(bytes_of, iter_text_blocks(texts))
    ]
    return pa.array(np.concatenate(counts))
