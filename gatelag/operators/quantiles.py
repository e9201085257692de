"""Exact quantiles computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gatelag.operators.frames import aggregate, with_columns

# Order-preserving log-scale buckets with a relative width of about 0.025%. The bucket count depends
# on the value range, not on the row count.
_BUCKET = "bigint(signum(value) * ceil(log1p(abs(value)) * 4096))"


def compute_exact_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    **extra_aggs: str,
) -> DataFrame:
    """Compute linearly interpolated quantiles per key from a finite `value` and its `weight`.

    Returns the keys, `n`, one column per entry in `probabilities`, and any `extra_aggs` evaluated
    over the same rows. Null values are ignored and duplicate values are allowed.

    Spark's `percentile` holds all distinct values of a group in one task's memory. This instead
    ranks each value as the total weight of the preceding buckets plus a running sum in its bucket.
    """
    ranked_df = _with_ranks(counts_df.filter("value IS NOT NULL"), keys)
    quantiles = {name: _interpolate_quantile(p) for name, p in probabilities.items()}
    return aggregate(ranked_df, keys, n="sum(weight)", **quantiles, **extra_aggs)


def _with_ranks(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the zero-based `_rank` of each value's first occurrence and its group's `_last_rank`."""
    keys_sql = ", ".join(keys)
    bucketed_df = with_columns(
        counts_df, _cell=f"struct(struct({keys_sql}) AS owner, {_BUCKET} AS bucket)"
    )
    offsets_df = aggregate(bucketed_df, ["_cell"], weight="sum(weight)").selectExpr(
        "_cell",
        "sum(weight) OVER (PARTITION BY _cell.owner ORDER BY _cell.bucket) - weight AS _before",
        "sum(weight) OVER (PARTITION BY _cell.owner) - 1 AS _last_rank",
    )
    running_sum = (
        "sum(weight) OVER (PARTITION BY _cell ORDER BY value ROWS UNBOUNDED PRECEDING)"
    )
    return with_columns(
        bucketed_df.join(offsets_df, "_cell"), _rank=f"_before + {running_sum} - weight"
    )


def _interpolate_quantile(probability: float) -> str:
    lower = f"max(if(_rank <= floor({probability}D * _last_rank), value, NULL))"
    upper = f"max(if(_rank <= ceil({probability}D * _last_rank), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * ({probability}D * max(_last_rank) % 1)"
