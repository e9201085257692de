"""Delay and cancellation statistics by time, airline, airport and route."""

from pyspark.sql import DataFrame, SparkSession

from gatelag.operators import delays
from gatelag.operators.features import model_ready
from gatelag.queries.inputs import table, load_training_table, load_valid_records

# Features with low enough cardinality to chart the delay class distribution per value.
CHARTED_FEATURES = (
    "year",
    "month",
    "day_of_week",
    "is_weekend",
    "season",
    "dep_hour",
    "is_morning_peak",
    "is_evening_peak",
    "is_red_eye",
    "distance_band",
)


def delay_mix_by_departure_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay class distribution per departure time bucket from raw records.

    Delays accumulate over the day, which is the main pattern the models learn. Shares sum to 1
    within each bucket.
    """
    return delays.class_distribution_by_departure_bucket(
        model_ready(load_valid_records(spark, data_dir))
    )


def delay_mix_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay class distribution per value of the calendar, time and distance features.

    A feature with the same `late_share` for every value has little predictive power.
    """
    return delays.class_distribution_by_feature(
        load_training_table(spark, data_dir), CHARTED_FEATURES
    )


def origin_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of departure delay per origin airport.

    Uses a fixed-size sketch per airport instead of exact ranking. The rank error is at most 0.1% of
    the airport's operated flights.
    """
    return delays.approximate_percentiles(table(spark, data_dir, "flight_history"))


def airline_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cancellations, diversions and delays by airline and month.

    Delay classes and means cover operated flights only. Cancellations are reported alongside them
    because cancelling flights can make the delay metrics look better.
    """
    return delays.monthly_airline_summary(table(spark, data_dir, "flight_history"))


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise departure delays per route, ranking each airport's routes by severe delays.

    The ranking shows which routes an airport should prioritise. Each direction is a separate route.
    """
    return delays.route_summary(table(spark, data_dir, "flight_history"))


def cancellations_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations by month and reason code from raw records.

    The models exclude cancelled flights, so weather and carrier disruptions are reported here.
    """
    return delays.cancellations_by_cause(load_valid_records(spark, data_dir))


def delay_cause_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's delay minutes by the five reported causes.

    This separates causes within the airline's control from external ones. A flight may count under
    several causes.
    """
    return delays.delay_minutes_by_cause(table(spark, data_dir, "flight_history"))
