"""Deterministic sampling: exact-size samples, stratified splits and permutations.

All randomness comes from hashing a row's id with a seed, so results do not depend on row order or
partitioning and are stable across task retries.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gatelag.functions.sql import Value, case_when, literal, lookup
from gatelag.operators.frames import aggregate, collect_bounded, with_columns

SEED = 42
TEST_FRACTION = 0.2
MAX_STRATA = 1_000

# Draws are counted in 2**14 equal-width buckets; only one bucket per stratum is ever sorted.
_DRAW_BUCKET = "shiftright(draw, 50)"

_ROWS_PER_CYCLE = 32
_ROWS_PER_SHUFFLE_TASK = 250_000


def draw(salt: str, seed: int, *columns: str) -> str:
    """Return SQL for a uniform 64-bit draw per row, independent across salts and seeds."""
    return f"xxhash64({literal(salt)}, {seed}, {', '.join(columns)})"


def compute_draw_upper_bound(sample_size: int, population: int) -> int:
    """Return an upper bound that covers at least `sample_size` of `population` draws.

    A margin of ten standard deviations keeps the probability of undersampling below 1 in 10**21.
    """
    padded_size = sample_size + 10 * math.isqrt(sample_size) + 110
    return -(2**63) + min(2**64 - 1, 2**64 * padded_size // population)


def compute_stratum_cutoffs(draws_df: DataFrame, quota_expr: str) -> dict[Value, int]:
    """Return the inclusive `draw` cutoff that selects exactly the row quota of each `stratum`.

    `quota_expr` is a SQL expression over the stratum size `n`; strata with a quota of 0 are omitted.
    The first pass counts rows per draw bucket. The second ranks only the bucket containing the
    cutoff, so neither pass shuffles the full table.
    """
    buckets_df = aggregate(
        with_columns(draws_df, band=_DRAW_BUCKET), ["stratum", "band"], size="count(*)"
    )
    cumulative_df = with_columns(
        buckets_df,
        n="sum(size) OVER (PARTITION BY stratum)",
        before="sum(size) OVER (PARTITION BY stratum ORDER BY band) - size",
    )
    boundaries_df = with_columns(cumulative_df, place=f"{quota_expr} - before").filter(
        "place BETWEEN 1 AND size"
    )
    boundaries = collect_bounded(boundaries_df, MAX_STRATA, "strata")
    cutoff_bucket = lookup("stratum", {row.stratum: row.band for row in boundaries})
    cutoff_rank = lookup("stratum", {row.stratum: row.place for row in boundaries})
    ranked_df = with_columns(
        draws_df.filter(f"{_DRAW_BUCKET} = {cutoff_bucket}"),
        place="row_number() OVER (PARTITION BY stratum ORDER BY draw)",
    )
    return dict(
        ranked_df.filter(f"place = {cutoff_rank}").select("stratum", "draw").collect()
    )


def sample_classes(
    df: DataFrame,
    id_column: str,
    target: str,
    quotas: Mapping[int, int],
    seed: int = SEED,
) -> DataFrame:
    """Sample uniformly within each class, taking exactly the row counts given in `quotas`."""
    draw_expr = draw("sample", seed, id_column)
    draws_df = df.selectExpr(f"{target} AS stratum", f"{draw_expr} AS draw")
    cutoffs = compute_stratum_cutoffs(draws_df, lookup("stratum", quotas))
    return df.filter(f"{draw_expr} <= {lookup(target, cutoffs)}")


@dataclass(frozen=True)
class TrainTestSplit:
    """A train/test split as a predicate on row id and class, small enough to store with a model."""

    id_column: str
    target: str
    seed: int
    cutoffs: Sequence[tuple[int, int]]

    @property
    def is_test(self) -> str:
        """SQL predicate that is true for rows in the test set."""
        cutoff = lookup(self.target, dict(self.cutoffs))
        return (
            f"coalesce({draw('split', self.seed, self.id_column)} <= {cutoff}, false)"
        )

    @property
    def name(self) -> str:
        """SQL expression for a row's split name: `train` or `test`."""
        return case_when({self.is_test: "test"}, otherwise=literal("train"))

    def train(self, df: DataFrame) -> DataFrame:
        """Return the training rows."""
        return df.filter(f"NOT {self.is_test}")

    def test(self, df: DataFrame) -> DataFrame:
        """Return the held-out test rows."""
        return df.filter(self.is_test)


def fit_split(
    df: DataFrame,
    id_column: str,
    target: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> TrainTestSplit:
    """Hold out `test_fraction` of each class, exact to the nearest row. Ids must be unique."""
    draws_df = df.selectExpr(
        f"{target} AS stratum", f"{draw('split', seed, id_column)} AS draw"
    )
    cutoffs = compute_stratum_cutoffs(
        draws_df.dropna(), f"bigint(round(n * {test_fraction}D))"
    )
    return TrainTestSplit(id_column, target, seed, sorted(cutoffs.items()))


def with_permuted_columns(
    df: DataFrame,
    id_column: str,
    columns: Sequence[str],
    repeats: int,
    seed: int = SEED,
) -> DataFrame:
    """Permute column values across the table, returning one row per `repeat_no` and input row.

    The added `donor` struct holds the id and `columns` of the row supplying the permuted values.
    Each repeat hashes the rows into small, randomly ordered cycles in which every row takes the
    next row's values. Each row is therefore a donor exactly once, and its own donor can be any row
    in the table. This costs one shuffle and needs no join or global sort.
    """
    row_count = df.count()
    num_cycles = max(1, row_count // _ROWS_PER_CYCLE)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(row_count * repeats / _ROWS_PER_SHUFFLE_TASK)
    )

    repeated_df = with_columns(df, repeat_no=f"explode(sequence(1, {repeats}))")
    draws_df = with_columns(
        repeated_df, _draw=draw("shuffle", seed, "repeat_no", id_column)
    )
    cycles_df = with_columns(draws_df, _circle=f"pmod(_draw, {num_cycles})")
    payload = f"struct({', '.join([id_column, *columns])})"
    partitioned_df = with_columns(
        cycles_df.repartition(num_partitions, "repeat_no", "_circle"), _gift=payload
    )
    cycle_window = f"OVER (PARTITION BY repeat_no, _circle ORDER BY _draw, {id_column})"
    donor = f"coalesce(lead(_gift) {cycle_window}, first(_gift) {cycle_window})"
    return with_columns(partitioned_df, donor=donor).drop("_draw", "_circle", "_gift")
