"""Airport and route summaries, consistency checks and deduplication of cleaned flights."""

from pyspark.sql import DataFrame

from gatelag.functions.sql import all_of, count_where, literal, rows, total
from gatelag.operators.frames import aggregate, block_filter_pushdown, with_columns
from gatelag.operators.sieve import Sieve, hash_keys

FLIGHT_KEY = ("fl_date", "airline_code", "fl_number", "origin", "dest")
HAS_FLIGHT_KEY = all_of(f"{name} IS NOT NULL" for name in FLIGHT_KEY)


def airport_directory(cleaned_df: DataFrame) -> DataFrame:
    """Return each airport's most frequent city and state, traffic and number of spelling variants."""
    endpoint_rows = (
        {
            "airport": endpoint,
            "city_name": f"{endpoint}_city_name",
            "state": f"{endpoint}_state",
            "departs": str(endpoint == "origin"),
        }
        for endpoint in ("origin", "dest")
    )
    spellings_df = aggregate(
        cleaned_df.selectExpr(rows(endpoint_rows)).filter("airport IS NOT NULL"),
        ["airport", "city_name", "state"],
        mentions="count(*)",
        leaving=count_where("departs"),
    )
    sort_key = "struct(city_name IS NULL, -mentions, city_name, state IS NULL, state)"
    airports_df = aggregate(
        spellings_df,
        ["airport"],
        place=f"min_by(struct(city_name, state), {sort_key})",
        departures=total("leaving"),
        arrivals=total("mentions - leaving"),
        spellings="count(city_name)",
    )
    return airports_df.select(
        "airport", "place.*", "departures", "arrivals", "spellings"
    )


def compute_block_time_gaps(cleaned_df: DataFrame) -> DataFrame:
    """Summarise, per route, the gap between block time from local times and the published duration.

    The most frequent gap is the route's time-zone difference; other gaps indicate bad records.
    """
    gaps_df = cleaned_df.selectExpr(
        "origin", "dest", "sched_block_mins - crs_elapsed_time AS gap"
    )
    valid_df = gaps_df.filter(
        "origin IS NOT NULL AND dest IS NOT NULL AND gap IS NOT NULL"
    )
    return aggregate(
        aggregate(valid_df, valid_df.columns, weight="count(*)"),
        ["origin", "dest"],
        flights="sum(weight)",
        usual_gap="min_by(gap, struct(-weight, gap))",
        other_gap_flights="sum(weight) - max(weight)",
        min_gap="min(gap)",
        max_gap="max(gap)",
    )


def get_latest_versions(
    cleaned_df: DataFrame, load_df: DataFrame, partition_column: str
) -> DataFrame:
    """Return the latest loaded record and the number of `versions` for each flight in `load_df`.

    Flights with a single record need no deduplication and are not shuffled. The latest records of
    the others are shuffled, then rebalanced by `partition_column`. They are selected on narrow rows
    with an aggregate rather than a window, so heavily duplicated flights are reduced map-side.
    """

    def filter_to_load(df: DataFrame) -> DataFrame:
        return df.join(load_df.select("record_id"), "record_id", "left_semi")

    # The load timestamp only approximates load membership. The sieve sends mismatches to the joins.
    load_time_filter = _build_load_time_filter(load_df)
    hashed_df = with_columns(
        cleaned_df, hash=hash_keys(FLIGHT_KEY), timely=load_time_filter
    )
    hashed_df = hashed_df.select("record_id", "hash", "timely")
    key_stats_df = aggregate(
        hashed_df.unionByName(
            filter_to_load(block_filter_pushdown(hashed_df)).drop("timely"),
            allowMissingColumns=True,
        ),
        ["hash"],
        named="bool_or(timely IS NULL)",
        suggested="bool_or(timely)",
        records="count(timely)",
    )
    sieve = Sieve.of(key_stats_df.filter("named != suggested OR named AND records > 1"))
    candidates_df, remaining_df = sieve.split(cleaned_df, FLIGHT_KEY)

    latest_ids_df = aggregate(
        candidates_df.join(
            filter_to_load(candidates_df).select(*FLIGHT_KEY),
            list(FLIGHT_KEY),
            "left_semi",
        ),
        FLIGHT_KEY,
        record_id="max(struct(loaded_at, record_id)).record_id",
        versions="count(*)",
    )
    deduplicated_df = candidates_df.join(
        latest_ids_df.select("record_id", "versions"), "record_id"
    )
    single_version_df = with_columns(
        remaining_df.filter(load_time_filter), versions="1L"
    )
    return deduplicated_df.hint("rebalance", partition_column).unionByName(
        single_version_df
    )


def _build_load_time_filter(load_df: DataFrame) -> str:
    """Build a SQL predicate that checks whether `loaded_at` is within the load's time range."""
    timestamps_df = load_df.select("loaded_at")
    bounds = timestamps_df.selectExpr(
        "string(min(loaded_at))", "string(max(loaded_at))"
    ).first()
    start, end = (
        f"try_cast({literal(bound)} AS {timestamps_df.dtypes[0][1]})"
        for bound in bounds
    )
    return f"coalesce(loaded_at BETWEEN {start} AND {end}, false)"
