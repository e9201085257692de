"""Time-of-day arithmetic. Times are local to each airport, with no time zone conversion."""

MINUTES_PER_DAY = 24 * 60


def clock_minutes(hhmm: str) -> str:
    """Convert an HHMM number to minutes since midnight. 2400 maps to 0; invalid times to null."""
    rounded = f"try_cast(rint({hhmm}) AS bigint)"
    is_valid = f"{rounded} >= 0 AND {rounded} <= 2400 AND {rounded} % 100 < 60"
    return f"if({is_valid}, ({rounded} div 100 * 60 + {rounded} % 100) % {MINUTES_PER_DAY}, NULL)"


def hour_of(minutes: str) -> str:
    """Convert minutes since midnight to the hour of day."""
    return f"floor({minutes} / 60)"


def departure_time(date: str, minutes: str) -> str:
    """Combine a date and minutes since midnight into a `timestamp_ntz`."""
    return f"cast({date} AS timestamp_ntz) + ({minutes}) * INTERVAL 1 MINUTE"


def arrival_time(date: str, departure: str, arrival: str) -> str:
    """Build the arrival timestamp, rolling over to the next day if `arrival` < `departure`."""
    return departure_time(
        date, f"{arrival} + if({arrival} < {departure}, {MINUTES_PER_DAY}, 0)"
    )


def block_minutes(date: str, departure: str, arrival: str) -> str:
    """Compute gate-to-gate minutes from the two local times, or null if the date is null."""
    return f"if({date} IS NULL, NULL, double(pmod({arrival} - {departure}, {MINUTES_PER_DAY})))"
