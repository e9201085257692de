"""Delay and cancellation summaries computed from cleaned flights or the training table.

Each summary aggregates before shuffling. Window functions only run on those aggregates, so hub
airports and large airlines do not cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gatelag.functions import flight
from gatelag.functions.labels import class_label
from gatelag.functions.sql import array, count_where, literal, rows, total
from gatelag.operators.frames import aggregate, value_counts, with_columns
from gatelag.operators.quantiles import compute_exact_quantiles
from gatelag.schema import CAUSE_COLUMNS, DELAY_CAUSES, DELAY_CLASSES, TARGET

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of `percentile_approx` is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000

# Upper edges of the delay bins, in minutes. The first and last bins are open-ended.
BIN_EDGES = range(-30, 361, 15)


def class_distribution_by_departure_bucket(df: DataFrame) -> DataFrame:
    """Return the flight count and share of each delay class per departure time bucket."""
    return aggregate(df, ["dep_time_bucket", TARGET], flights="count(*)").selectExpr(
        "dep_time_bucket",
        TARGET,
        f"{class_label(TARGET)} AS class_label",
        "flights",
        "flights / sum(flights) OVER (PARTITION BY dep_time_bucket) AS share",
    )


def class_distribution_by_feature(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count flights per delay class for each value of each feature, including null."""
    string_df = with_columns(df, **{name: f"string({name})" for name in features})
    distribution_df = aggregate(
        value_counts(string_df, features, [TARGET]),
        ["column_name", "value"],
        flights="sum(weight)",
        **{
            f"class_{k}": total(f"if({TARGET} = {k}, weight, 0)") for k in DELAY_CLASSES
        },
        late_share=f"sum(if({TARGET} > 0, weight, 0)) / sum(weight)",
    )
    return distribution_df.withColumnsRenamed(
        {"column_name": "feature", "value": "feature_value"}
    )


def delay_histogram(cleaned_df: DataFrame) -> DataFrame:
    """Count departure delays in 15-minute bins before and after clipping, including empty bins."""

    def bin_end_expr(minutes: str) -> str:
        clamped = f"greatest({BIN_EDGES[0]}, least({minutes}, {BIN_EDGES[-1]}))"
        return f"ceil({clamped} / {BIN_EDGES.step}) * {BIN_EDGES.step}"

    def count_flights_where(condition: str) -> str:
        return f"aggregate(moves, 0L, (so_far, move) -> so_far + if({condition}, move.flights, 0))"

    binned_df = cleaned_df.filter("dep_delay IS NOT NULL").selectExpr(
        f"{bin_end_expr('dep_delay')} AS before",
        f"{bin_end_expr('dep_delay_clean')} AS after",
    )
    pair_counts_df = aggregate(binned_df, ["before", "after"], flights="count(*)")
    all_bins_df = with_columns(
        aggregate(
            pair_counts_df, moves="collect_list(struct(*))", everything="sum(flights)"
        ),
        bin_end=f"explode({array(map(str, BIN_EDGES))})",
    )
    return all_bins_df.selectExpr(
        "bin_end",
        f"{count_flights_where('move.before = bin_end')} AS flights",
        f"{count_flights_where('move.after = bin_end')} AS clipped_flights",
        f"try_divide({count_flights_where('move.before <= bin_end')}, everything) AS cumulative_share",
    )


def approximate_percentiles(cleaned_df: DataFrame) -> DataFrame:
    """Estimate departure delay percentiles per origin airport using mergeable sketches."""
    quantiles = array(f"{percentile / 100}D" for percentile in PERCENTILES)
    estimates_df = aggregate(
        cleaned_df.filter(
            f"{flight.is_operated()} AND origin IS NOT NULL AND dep_delay IS NOT NULL"
        ),
        ["origin"],
        flights="count(*)",
        estimates=f"percentile_approx(dep_delay, {quantiles}, {SKETCH_ACCURACY})",
    )
    percentile_exprs = (
        f"estimates[{i}] AS p{percentile}" for i, percentile in enumerate(PERCENTILES)
    )
    return estimates_df.selectExpr("origin", "flights", *percentile_exprs)


def monthly_airline_summary(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate flight outcomes by airline and month. Mean delays cover operated flights only."""
    filtered_df = cleaned_df.filter("airline IS NOT NULL AND fl_date IS NOT NULL")
    return aggregate(
        with_columns(filtered_df, flight_month="trunc(fl_date, 'month')"),
        ["airline", "flight_month"],
        **flight.outcome_counts(),
        mean_dep_delay=f"avg(dep_delay) FILTER (WHERE {flight.is_operated()})",
        mean_arr_delay=f"avg(arr_delay) FILTER (WHERE {flight.is_operated()})",
    )


def daily_airport_summary(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate flight outcomes by date and origin airport. Also supports streaming input."""
    filtered_df = cleaned_df.filter("fl_date IS NOT NULL AND origin IS NOT NULL")
    return aggregate(filtered_df, ["fl_date", "origin"], **flight.outcome_counts())


def route_summary(cleaned_df: DataFrame) -> DataFrame:
    """Return each route's late share and exact median delay, ranked per origin by severe delays."""
    operated_df = cleaned_df.filter(
        f"{flight.is_operated()} AND origin IS NOT NULL AND dest IS NOT NULL AND dep_delay IS NOT NULL"
    )
    counts_df = aggregate(
        operated_df, ["origin", "dest", "dep_delay"], weight="count(*)"
    )
    delay_class = flight.delay_class("value")
    routes_df = compute_exact_quantiles(
        counts_df.withColumnRenamed("dep_delay", "value"),
        ["origin", "dest"],
        {"median_dep_delay": 0.5},
        late_flights=total(f"if({delay_class} > 0, weight, 0)"),
        severe_flights=total(f"if({delay_class} = {DELAY_CLASSES[-1]}, weight, 0)"),
    )
    rank_window = "PARTITION BY origin ORDER BY severe_flights DESC, dest"
    return routes_df.selectExpr(
        "origin",
        "dest",
        f"{flight.route()} AS route",
        "n AS flights",
        "late_flights / n AS late_share",
        "severe_flights",
        "median_dep_delay",
        f"row_number() OVER ({rank_window}) AS rank_at_origin",
    )


def cancellations_by_cause(cleaned_df: DataFrame) -> DataFrame:
    """Count cancellations by month and code, with shares of monthly cancellations and flights."""
    dated_df = with_columns(
        cleaned_df.filter("fl_date IS NOT NULL"), flight_month="trunc(fl_date, 'month')"
    )
    counts_df = aggregate(
        dated_df,
        ["flight_month", "cancellation_code"],
        flights="count(*)",
        cancelled_flights=count_where("cancelled != 0"),
    )
    month_window = "OVER (PARTITION BY flight_month)"
    shares_df = with_columns(
        counts_df,
        share_of_cancelled=f"try_divide(cancelled_flights, sum(cancelled_flights) {month_window})",
        share_of_flights=f"cancelled_flights / sum(flights) {month_window}",
    )
    return shares_df.filter("cancelled_flights > 0").drop("flights")


def delay_minutes_by_cause(cleaned_df: DataFrame) -> DataFrame:
    """Sum each airline's delay minutes on operated flights for the five reported causes."""
    totals_df = aggregate(
        cleaned_df.filter(f"{flight.is_operated()} AND airline IS NOT NULL"),
        ["airline"],
        **{name: total(name) for name in CAUSE_COLUMNS},
        **{f"{name}_flights": count_where(f"{name} > 0") for name in CAUSE_COLUMNS},
    )
    cause_rows = (
        {
            "cause": literal(cause),
            "minutes": name,
            "flights_affected": f"{name}_flights",
            "share_of_minutes": f"try_divide({name}, {' + '.join(CAUSE_COLUMNS)})",
        }
        for cause, name in zip(DELAY_CAUSES, CAUSE_COLUMNS, strict=True)
    )
    return totals_df.selectExpr("airline", rows(cause_rows))
