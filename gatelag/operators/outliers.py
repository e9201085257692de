"""Robust outlier bounds: three interquartile ranges beyond the quartiles of each measure."""

from collections.abc import Mapping, Sequence
from typing import TypedDict

from pyspark.sql import DataFrame

from gatelag.functions.sql import count_where, is_in, literal, lookup, rows, total
from gatelag.functions.text import typed_text
from gatelag.functions.values import finite_or_null, parse_number
from gatelag.operators.frames import (
    aggregate,
    block_filter_pushdown,
    value_counts,
    with_columns,
)
from gatelag.operators.quantiles import compute_exact_quantiles
from gatelag.operators.ranking import get_top_rows
from gatelag.operators.sampling import draw, compute_draw_upper_bound
from gatelag.schema import DURATION_MEASURES, MEASURES
from gatelag.sources.workspace import checkpoint

IQR_MULTIPLIER = 3
SAMPLE_SIZE = 33_333
SAMPLE_SEED = 7

_QUARTILES = {"q1": 0.25, "q3": 0.75}


class ClipRange(TypedDict):
    """The inclusive lower and upper bounds for clipping."""

    lower: float
    upper: float


Bounds = Mapping[str, ClipRange]


def fit_bounds(records: DataFrame) -> Bounds:
    """Fit clipping bounds for every measure with a numeric value in the raw or typed records."""
    if not _get_measure_columns(records):
        return {}
    bounds_by_column = {
        row.column_name: row for row in compute_bounds_table(records).collect()
    }
    return {
        name: ClipRange(
            lower=bounds_by_column[name].lower_bound,
            upper=bounds_by_column[name].upper_bound,
        )
        for name in MEASURES
        if name in bounds_by_column
    }


def compute_bounds_table(records: DataFrame) -> DataFrame:
    """Compute the count, exact quartiles and bounds of each measure over all records."""
    return _with_bounds(
        compute_exact_quantiles(
            _count_numeric_values(records), ["column_name"], _QUARTILES
        )
    )


def compute_bounds_by_group(records: DataFrame, key: str) -> DataFrame:
    """Compute bounds and outlier counts for each measure, grouped by the string column `key`."""
    counts_df = with_columns(
        _count_numeric_values(records, [key]), **{key: typed_text(key)}
    )
    counts_df = checkpoint(counts_df.filter(f"{key} IS NOT NULL AND value IS NOT NULL"))
    group_keys = [key, "column_name"]
    bounds_df = _with_bounds(compute_exact_quantiles(counts_df, group_keys, _QUARTILES))
    outlier_count = total("if(value < lower_bound OR value > upper_bound, weight, 0)")
    return aggregate(
        counts_df.join(bounds_df, group_keys), bounds_df.columns, outliers=outlier_count
    )


def compute_sampled_bounds(
    records: DataFrame, id_column: str, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Compute bounds from a uniform sample, without replacement, of `size` values per measure.

    The sample consists of the values with the smallest random draws. Counting the values first gives
    an upper bound on those draws, so only slightly more than `size` per measure reach the shuffle.
    """
    count_exprs = {
        name: count_where(f"abs({parse_number(name)}) < double('Infinity')")
        for name in _get_measure_columns(records)
    }
    finite_counts = (
        aggregate(_cast_measures_to_string(records, []), **count_exprs).first().asDict()
    )
    population_sizes = {name: n for name, n in finite_counts.items() if n}
    max_draw = lookup(
        "column_name",
        {
            name: compute_draw_upper_bound(size, n)
            for name, n in population_sizes.items()
        },
    )

    draws_df = _cast_measures_to_string(
        with_columns(records, draw=draw("bounds", seed, id_column)), ["draw"]
    )
    unpivoted_df = draws_df.unpivot(
        ["draw"], _get_measure_columns(records), "column_name", "value"
    )
    candidates_df = block_filter_pushdown(
        _parse_values(unpivoted_df.filter(f"draw <= {max_draw}"))
    ).filter("value IS NOT NULL")
    summary_df = aggregate(
        get_top_rows(candidates_df, ["column_name"], ["draw", "value"], size, "place"),
        ["column_name"],
        n=f"bigint({lookup('column_name', population_sizes)})",
        sample_size="count(*)",
        **{
            name: f"percentile(value, {probability})"
            for name, probability in _QUARTILES.items()
        },
    )
    return _with_bounds(summary_df)


def summarise_clipping(cleaned: DataFrame) -> DataFrame:
    """Count the clipped values per measure and compare the mean and max before and after."""
    summary_rows = (
        {
            "column_name": literal(name),
            "n": f"count({name})",
            "raised": count_where(f"{name}_clean > {name}"),
            "lowered": count_where(f"{name}_clean < {name}"),
            "mean_before": f"avg({name})",
            "mean_after": f"avg({name}_clean)",
            "max_before": f"max({name})",
            "max_after": f"max({name}_clean)",
        }
        for name in _get_measure_columns(cleaned)
    )
    return cleaned.selectExpr(rows(summary_rows))


def _get_measure_columns(df: DataFrame) -> list[str]:
    available_columns = {name.lower() for name in df.columns}
    return [name for name in MEASURES if name in available_columns]


def _count_numeric_values(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count raw string values before parsing, so each distinct string is parsed only once."""
    return block_filter_pushdown(
        _parse_values(
            value_counts(
                _cast_measures_to_string(records, keys),
                _get_measure_columns(records),
                keys,
            )
        )
    )


def _cast_measures_to_string(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    cast_exprs = [f"string({name}) AS {name}" for name in _get_measure_columns(records)]
    return records.selectExpr(*keys, *cast_exprs)


def _parse_values(df: DataFrame) -> DataFrame:
    return with_columns(
        with_columns(df, value=parse_number("value")), value=finite_or_null("value")
    )


def _with_bounds(quartiles_df: DataFrame) -> DataFrame:
    iqr_margin = f"{IQR_MULTIPLIER} * (q3 - q1)"
    is_duration = is_in("column_name", DURATION_MEASURES)
    return with_columns(
        quartiles_df,
        lower_bound=f"greatest(q1 - {iqr_margin}, if({is_duration}, 0D, NULL))",
        upper_bound=f"q3 + {iqr_margin}",
    )
