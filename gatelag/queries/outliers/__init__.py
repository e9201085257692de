"""Outlier bounds for delays and durations, and the effects of clipping to them."""

from pyspark.sql import DataFrame, SparkSession

from gatelag.operators import delays, outliers
from gatelag.operators.cleaning import clean
from gatelag.operators.frames import repartition_if_small
from gatelag.queries.inputs import table


def winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier bounds for the six measures from exact quartiles over all raw records.

    Cleaning clips values to these bounds. Measures with no numeric values are omitted.
    """
    return outliers.compute_bounds_table(table(spark, data_dir, "flights_raw"))


def winsor_bounds_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outlier bounds from a fixed-size random sample of each measure.

    The sample is deterministic and contains 33,333 values, or all values if there are fewer.
    """
    return outliers.compute_sampled_bounds(
        table(spark, data_dir, "flights_raw"), "record_id"
    )


def winsor_bounds_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier bounds and outlier counts per origin airport.

    A taxi time that is normal at a hub is an outlier at a small airport. There is one row per
    airport and measure.
    """
    return outliers.compute_bounds_by_group(
        table(spark, data_dir, "flights_raw"), "origin"
    )


def winsor_clipping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clipped values of each measure and report the effect on its mean and maximum.

    This shows the information lost by using a `*_clean` column instead of the original.
    """
    raw_df = table(spark, data_dir, "flights_raw")
    return outliers.summarise_clipping(
        clean(repartition_if_small(raw_df), outliers.fit_bounds(raw_df))
    )


def departure_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of departure delays in 15-minute bins, before and after clipping.

    Clipping collapses the tail into one bin, which is why the model target uses the unclipped
    delay. The upper edges of the 27 bins range from -30 to 360 minutes.
    """
    raw_df = table(spark, data_dir, "flights_raw")
    return delays.delay_histogram(
        clean(raw_df, outliers.fit_bounds(raw_df.select("dep_delay")))
    )
