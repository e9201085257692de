"""Exact substring deduplication (Lee et al., 2022) using a distributed merge sort of suffixes.

Each task sorts the anchored suffixes of its texts into runs, range-partitions them on sampled
splitters and shuffles the front-coded chunks. The task for each range merges its chunks with a
loser tree, which also yields the longest common prefix (LCP) lengths used to detect duplicates.

Each run is deduplicated before the shuffle, so it emits a passage once however often it occurs.
When there are more ranges than one task should merge, the shuffle uses multiple levels
(Kurpicz et al., 2024), which keeps chunks large and per-task memory independent of corpus size.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, expr, length, when

from gatelag.llm.blocks import Batches, rebatch_by_size, bytes_of
from gatelag.llm.documents import TEXT_BYTES
from gatelag.llm.shuffles import (
    broadcast_model,
    has_duplicates,
    join_skewed,
    get_shuffle_partitions,
    materialize,
)
from gatelag.llm.spans import SPANS_TYPE, remove_spans
from gatelag.llm.suffix_runs import (
    Suffixes,
    as_strings,
    front_encode,
    merge_runs,
    sort_run,
)
from gatelag.llm.suffix_windows import DUPLICATE_SPAN_DTYPE, Anchoring
from gatelag.operators.frames import aggregate, with_columns
from gatelag.sources.workspace import checkpoint

# Sampling only balances the ranges and never affects results. With this many excerpts per range,
# a seed that reaches this count in the sample would fill about an eighth of a range.
_EXCERPTS_PER_RANGE, _COMMON_SEED_COUNT = 64, 32
_MAX_AVOIDED_SEEDS = 1 << 18
# Above this limit, the ranges between splitters are subpartitioned by seed hash.
_MAX_SAMPLED_RANGES = 1024

_TEXT_KEY = ["text_id", "variant"]
_RUN_CHUNK_SCHEMA = "part int, lane bigint, run binary, repeats binary"
_DUPLICATE_SPAN_SCHEMA = "text_id bigint, variant bigint, start int, stop int"


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Substring deduplication settings. Only `min_bytes`, the shortest match, affects results.

    A task holds about `run_suffixes` suffixes, each using under 1 kB of working memory, and merges
    at most about `fan_in` runs. A lower `fan_in` makes each level faster because chunks are
    larger, but every additional level reshuffles all suffixes.
    """

    min_bytes: int = 100
    run_suffixes: int = 160_000
    fan_in: int = 8192

    def __post_init__(self) -> None:
        if not 2 <= self.min_bytes <= 1000 or self.run_suffixes < 1 or self.fan_in < 2:
            raise ValueError(
                "Repeats need 2 to 1,000 bytes, runs a suffix, and merges two runs"
            )


@dataclass(frozen=True)
class _SuffixRanges:
    """Range partitioner for the suffix array. Suffixes with the same seed always share a range."""

    anchoring: Anchoring
    splitters: np.ndarray
    divisions: int

    def __len__(self) -> int:
        return (len(self.splitters) + 1) * self.divisions

    def cut(
        self,
        run: Suffixes,
        lcp: np.ndarray,
        prior_spans: bytes,
        lane: int,
        ranges_per_part: int,
    ) -> pa.Table:
        """Deduplicate a run and front-code the rest as one chunk per `ranges_per_part` ranges.

        The duplicate spans found so far are split evenly across the chunks and passed downstream.
        """
        new_spans, rows = self.anchoring.find_repeats(run, lcp)
        seeds = run.ahead[rows, : self.anchoring.seed]
        range_ids = np.searchsorted(self.splitters, as_strings(seeds)) * self.divisions
        if self.divisions > 1:
            range_ids += np.fromiter(map(zlib.crc32, seeds), np.int64) % self.divisions
        order = np.argsort(range_ids // ranges_per_part, kind="stable")
        part_ids, starts = np.unique(
            range_ids[order] // ranges_per_part, return_index=True
        )
        all_spans = np.concatenate(
            [np.frombuffer(prior_spans, DUPLICATE_SPAN_DTYPE), new_spans]
        )
        return pa.table(
            {
                "part": part_ids.astype(np.int32),
                "lane": np.full(len(part_ids), lane),
                "run": [
                    front_encode(run.take(part_rows))
                    for part_rows in np.split(rows[order], starts[1:])
                ],
                "repeats": [
                    spans.tobytes()
                    for spans in np.array_split(all_spans, len(part_ids))
                ],
            }
        )


def find_repeats(
    documents: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Find every byte covered by a substring of `min_bytes` bytes that has an earlier occurrence.

    An occurrence is earlier if its document has a smaller id, or if it starts earlier in the same
    document. Matches never cross document boundaries. Returns one row per document: `doc_id`, the
    UTF-8 length `n_bytes`, the maximal `spans` to remove, and the remaining bytes as `kept`.

    Null texts are treated as empty and null ids sort last. Rows with the same id and text count as
    one document, and each gets its result; different texts with the same id are ordered by hash.
    Empty input produces no rows. Other columns are not read.
    """
    annotated_df = _with_duplicate_spans(documents.select("doc_id", "text"), settings)
    content = expr("CAST(coalesce(document.text, '') AS BINARY)")
    return annotated_df.select(
        "document.doc_id",
        length(content).cast("bigint").alias("n_bytes"),
        "spans",
        remove_spans(content, col("spans")).alias("kept"),
    )


def remove_duplicate_substrings(
    documents: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove the spans found by `find_repeats` from each text, preserving all rows and columns.

    Null texts stay null. Partially removed multi-byte characters are dropped entirely.
    """

    @arrow_udf("string")
    def decode_utf8(contents: pa.Array) -> pa.Array:
        return pa.array(
            [value.as_py().decode(errors="ignore") for value in contents], pa.string()
        )

    text = col("document.text")
    deduped_text = decode_utf8(remove_spans(text.cast("binary"), col("spans")))
    deduped_doc = col("document").withField(
        "text", when(text.isNotNull(), deduped_text)
    )
    return (
        _with_duplicate_spans(documents, settings)
        .select(deduped_doc.alias("document"))
        .select("document.*")
    )


def _with_duplicate_spans(
    documents: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return each row as a `document` struct along with its maximal duplicate `spans`."""
    text_id_expr = f"coalesce(doc_id, {2**63 - 1}L) AS text_id"
    # Every suffix stores its text key and hashes do not compress, so skip the hash for unique ids.
    has_duplicate_ids = has_duplicates(documents.selectExpr(text_id_expr), "text_id")
    key_exprs = [
        text_id_expr,
        f"xxhash64({TEXT_BYTES}) AS variant" if has_duplicate_ids else "0L AS variant",
    ]
    texts = documents.selectExpr(*key_exprs, f"{TEXT_BYTES} AS text")
    duplicates_df = materialize(_find_duplicate_spans(texts, settings), "repeats")

    window_spec = f"PARTITION BY {', '.join(_TEXT_KEY)} ORDER BY start, stop"
    prev_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    group_starts_df = with_columns(
        duplicates_df, opens=f"if(start <= {prev_max_stop}, NULL, start)"
    )
    filled_df = with_columns(group_starts_df, start=f"max(opens) OVER ({window_spec})")
    merged_df = aggregate(filled_df, [*_TEXT_KEY, "start"], stop="max(stop)")
    spans_df = aggregate(
        merged_df, _TEXT_KEY, spans="sort_array(collect_list(struct(start, stop)))"
    )
    keyed_df = documents.selectExpr("struct(*) AS document", *key_exprs)
    joined_df = join_skewed(keyed_df, spans_df, _TEXT_KEY, "left")
    return joined_df.selectExpr(
        "document", f"coalesce(spans, CAST(array() AS {SPANS_TYPE})) AS spans"
    )


def _find_duplicate_spans(
    texts: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the duplicate windows."""
    ranges = _fit_ranges(texts, settings)
    num_levels = max(1, math.ceil(math.log(len(ranges), settings.fan_in)))
    fan_out = math.ceil(len(ranges) ** (1 / num_levels))
    ranges_bc = broadcast_model(texts.sparkSession, ranges)
    ranges_per_part = fan_out ** (num_levels - 1)

    def build_runs(batches: Batches) -> Batches:
        for suffixes in _iter_suffix_runs(
            _deduplicate_sorted(batches),
            ranges_bc.value.anchoring,
            settings.run_suffixes,
        ):
            lane = zlib.crc32(suffixes.origins[:1].tobytes())
            yield from ranges_bc.value.cut(
                *sort_run(suffixes), b"", lane, ranges_per_part
            ).to_batches()

    # Sort first so that a retried task produces the same chunks regardless of input row order.
    chunks_df = texts.sortWithinPartitions(*_TEXT_KEY).mapInArrow(
        build_runs, _RUN_CHUNK_SCHEMA
    )
    for level in reversed(range(num_levels)):
        chunks_df = _merge_level(
            chunks_df,
            ranges_bc,
            fan_out**level,
            fan_out ** (level - 1) if level else None,
        )
    return chunks_df


def _merge_level(
    chunks_df: DataFrame,
    ranges_bc: Broadcast,
    ranges_per_part: int,
    next_ranges_per_part: int | None,
) -> DataFrame:
    """Merge one level's chunks, then split them for the next level or emit the duplicate spans.

    Each part is spread over `ranges_per_part` tasks, so each task gets about one run of suffixes.
    `next_ranges_per_part` is None at the final level.
    """

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        anchoring = ranges_bc.value.anchoring
        run, lcp = merge_runs(
            chunks["run"].to_pylist(), anchoring.length, anchoring.reach
        )
        prior_spans = b"".join(chunks["repeats"].to_pylist())
        if next_ranges_per_part:
            return ranges_bc.value.cut(
                run, lcp, prior_spans, chunks["task"][0].as_py(), next_ranges_per_part
            )
        new_spans, _ = anchoring.find_repeats(run, lcp)
        all_spans = np.concatenate(
            [np.frombuffer(prior_spans, DUPLICATE_SPAN_DTYPE), new_spans]
        )
        columns = [all_spans[name].copy() for name in DUPLICATE_SPAN_DTYPE.names]
        return pa.table(columns, [*_TEXT_KEY, "start", "stop"])

    num_tasks = math.ceil(len(ranges_bc.value) / ranges_per_part) * ranges_per_part
    assigned_df = with_columns(
        chunks_df, task=f"int(part * {ranges_per_part} + lane % {ranges_per_part})"
    )
    grouped = assigned_df.repartitionById(num_tasks, "task").groupBy("task")
    return grouped.applyInArrow(
        merge_chunks,
        _RUN_CHUNK_SCHEMA if next_ranges_per_part else _DUPLICATE_SPAN_SCHEMA,
    )


def _deduplicate_sorted(batches: Batches) -> Batches:
    """Deduplicate sorted texts by key, as suffixes with equal origins never remove each other."""
    last_key = None
    for batch in filter(len, batches):
        keys = np.column_stack([batch[name].to_numpy() for name in _TEXT_KEY])
        is_new_key = np.append(
            tuple(keys[0]) != last_key, (keys[1:] != keys[:-1]).any(axis=1)
        )
        last_key = tuple(keys[-1])
        yield batch if is_new_key.all() else batch.filter(is_new_key)


def _iter_suffix_runs(
    batches: Batches, anchoring: Anchoring, run_size: int
) -> Iterator[Suffixes]:
    """Yield a task's suffixes in groups of about `run_size`. A long text may span many groups."""
    buffer, count = [], 0
    for block in rebatch_by_size(batches):
        keys = (block[name].to_numpy() for name in _TEXT_KEY)
        for suffixes in anchoring.suffixes(*bytes_of(block["text"]), *keys):
            buffer.append(suffixes)
            count += len(suffixes)
            if count >= run_size:
                run = Suffixes.joined(buffer)
                buffer = []
                count = 0
                yield run
    if count:
        yield Suffixes.joined(buffer)


def _fit_ranges(texts: DataFrame, settings: SubstringDedupSettings) -> _SuffixRanges:
    """Choose range splitters and frequent seeds to avoid from evenly spaced corpus excerpts."""
    anchoring = Anchoring(settings.min_bytes)
    total_bytes = aggregate(texts, size="coalesce(sum(length(text)), 0)").first()[
        "size"
    ]
    estimated_suffixes = 2 * total_bytes / (anchoring.reach + 2)
    num_ranges = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(estimated_suffixes / settings.run_suffixes),
    )
    width = 2 * anchoring.length
    stride = max(width, total_bytes // (num_ranges * _EXCERPTS_PER_RANGE))
    excerpts_df = checkpoint(_sample_excerpts(texts, width, stride))

    starts_expr = f"explode(sequence(1, length(text) - {anchoring.seed} + 1)) AS start"
    seeds_df = excerpts_df.selectExpr("text", starts_expr).selectExpr(
        f"substring(text, start, {anchoring.seed}) AS seed"
    )
    frequent_df = aggregate(seeds_df, ["seed"], n="count(*)").filter(
        f"n >= {_COMMON_SEED_COUNT}"
    )
    top_seeds = (
        frequent_df.orderBy(desc("n"), "seed").limit(_MAX_AVOIDED_SEEDS).toArrow()
    )
    anchoring = anchoring.avoiding(bytes_of(top_seeds["seed"].combine_chunks())[0])

    divisions = math.ceil(num_ranges / _MAX_SAMPLED_RANGES)
    sample_df = excerpts_df.sample(1 / divisions, 0).limit(
        2 * _MAX_SAMPLED_RANGES * _EXCERPTS_PER_RANGE
    )
    runs = _iter_suffix_runs(
        sample_df.toArrow().to_batches(), anchoring, settings.run_suffixes
    )
    # Runs are deduplicated before the shuffle, so count each seed once.
    sampled_seeds = [as_strings(run.ahead[:, : anchoring.seed]) for run in runs]
    keys = np.unique(
        np.concatenate([np.zeros(1, f"S{anchoring.seed}"), *sampled_seeds])
    )
    num_sampled_ranges = math.ceil(num_ranges / divisions)
    splitters = np.unique(
        keys[np.arange(1, num_sampled_ranges) * len(keys) // num_sampled_ranges]
    )
    return _SuffixRanges(anchoring, splitters, divisions)


def _sample_excerpts(texts: DataFrame, width: int, stride: int) -> DataFrame:
    """Sample up to `width` bytes every `stride` bytes, without bias at the start of a text."""
    first_start = f"pmod(xxhash64(text_id, variant), {stride}L) - {width}"
    starts_expr = f"if({first_start} < length(text), sequence({first_start}, length(text), {stride}L), NULL)"
    excerpt_expr = (
        f"substring(text, int(greatest(start, 0)) + 1, {width} + int(least(start, 0)))"
    )
    exploded_df = texts.selectExpr("*", f"explode({starts_expr}) AS start")
    excerpts_df = exploded_df.selectExpr(*_TEXT_KEY, f"{excerpt_expr} AS text")
    return excerpts_df.filter(f"length(text) >= {width // 2}")
