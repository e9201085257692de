"""Expressions that classify flights by outcome, delay, time of day, season and distance."""

from collections.abc import Collection, Iterable

from gatelag.functions.sql import all_of, count_where, case_when, is_in, lookup
from gatelag.schema import CLASS_THRESHOLDS, DELAY_CLASSES, FLAG_COLUMNS, TARGET

# Start hour of each time-of-day bucket. The last bucket wraps past midnight.
DAY_PARTS = {
    5: "Early Morning",
    9: "Morning",
    12: "Afternoon",
    17: "Evening",
    21: "Night",
}

# Three months each, starting with December.
SEASONS = ("Winter", "Spring", "Summer", "Fall")

# Scheduled departure hours for the two peak periods and for red-eye flights.
MORNING_PEAK_HOURS = (6, 7, 8)
EVENING_PEAK_HOURS = (17, 18, 19, 20)
RED_EYE_HOURS = (22, 23, 0, 1, 2, 3, 4)

# Saturday and Sunday (Monday = 0).
WEEKEND_DAYS = (5, 6)

MEDIUM_HAUL_MILES = 500
LONG_HAUL_MILES = 1500


def is_operated(columns: Collection[str] = FLAG_COLUMNS) -> str:
    """Check that a flight was neither cancelled nor diverted. Flags not in `columns` count as 0."""
    return all_of(f"{name} = 0" for name in FLAG_COLUMNS if name in columns)


def delay_class(minutes: str, target: str = TARGET) -> str:
    """Return the delay class as the number of thresholds exceeded, or null for a null delay."""
    return f"({' + '.join(f'bigint({minutes} > {threshold})' for threshold in CLASS_THRESHOLDS[target])})"


def outcome_counts() -> dict[str, str]:
    """Return aggregate expressions that count cleaned flights by outcome."""
    class_expr = delay_class("dep_delay")
    return {
        "flights": "count(*)",
        "cancelled_flights": count_where("cancelled != 0"),
        "diverted_flights": count_where("cancelled = 0 AND diverted != 0"),
        **{
            f"class_{k}": count_where(f"{is_operated()} AND {class_expr} = {k}")
            for k in DELAY_CLASSES
        },
    }


def day_part(hour: str) -> str:
    """Map an hour to its time-of-day bucket."""
    branches_desc = {
        f"{hour} >= {start}": name for start, name in reversed(DAY_PARTS.items())
    }
    return case_when(
        {**branches_desc, f"{hour} IS NOT NULL": DAY_PARTS[max(DAY_PARTS)]}
    )


def season(month: str) -> str:
    """Map a month (1-12) to its Northern Hemisphere meteorological season."""
    return lookup(f"({month} % 12 div 3)", dict(enumerate(SEASONS)))


def distance_band(miles: str) -> str:
    """Bucket a distance into short, medium or long haul."""
    return case_when(
        {
            f"{miles} >= {LONG_HAUL_MILES}": "Long Haul",
            f"{miles} >= {MEDIUM_HAUL_MILES}": "Medium Haul",
            f"{miles} IS NOT NULL": "Short Haul",
        }
    )


def indicator(value: str, options: Iterable[int]) -> str:
    """Return 1 if the value is in `options`, otherwise 0 (including for null)."""
    return f"if({is_in(value, options)}, 1L, 0L)"


def route(origin: str = "origin", dest: str = "dest") -> str:
    """Build a directional route key such as `QVH_ZAL`, or null if either airport is null."""
    return f"concat({origin}, '_', {dest})"
