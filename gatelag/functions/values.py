"""Strict parsing of numbers, flags and dates. Invalid input yields null instead of an error."""

from gatelag.functions.sql import literal
from gatelag.functions.text import strip_padding

_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"


def parse_number(text: str) -> str:
    """Parse a decimal such as `-7`, `.5` or `1e2` as a double, ignoring surrounding whitespace.

    A plain cast would also accept `15d`, `NaN` and hexadecimal. Wrap the result in
    `finite_or_null` to null out values whose exponent overflows.
    """
    return f"try_cast({_extract_full_match(text, _DECIMAL_PATTERN)} AS double)"


def parse_date(text: str) -> str:
    """Parse a valid `yyyy-MM-dd` date. A plain cast would also accept `2020` or a time suffix."""
    return f"try_cast({_extract_full_match(text, _ISO_DATE_PATTERN)} AS date)"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({number}) < double('Infinity'), {number}, NULL)"


def flag(number: str) -> str:
    """Cast a number to bigint, truncating toward zero and defaulting to 0 for null."""
    return f"coalesce(try_cast({number} AS bigint), 0L)"


def cast_value(value: str, data_type: str) -> str:
    """Cast a serialized value back to its original type. Integers may have a trailing `.0`."""
    if data_type == "bigint":
        return f"try_cast(try_cast({value} AS decimal(38, 9)) AS bigint)"
    cast_expr = f"try_cast({value} AS {data_type})"
    return finite_or_null(cast_expr) if data_type == "double" else cast_expr


def clip(number: str, lower: float, upper: float) -> str:
    """Clip a number to the bounds, applying `upper` and then `lower`. Nulls are preserved."""
    clipped = f"greatest(least({number}, {literal(upper)}), {literal(lower)})"
    return f"if({number} IS NULL, NULL, {clipped})"


def _extract_full_match(text: str, pattern: str) -> str:
    """Return the trimmed text if it matches, else null, to avoid costly `try_cast` exceptions."""
    exact, padded = (
        literal(rf"\A{padding}{pattern}{padding}\z")
        for padding in ("", _PADDING_PATTERN)
    )
    return f"if({text} RLIKE {exact}, {text}, if({text} RLIKE {padded}, {strip_padding(text)}, NULL))"
