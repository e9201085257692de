"""Helpers for building Spark SQL expressions safely."""

import datetime
from collections.abc import Iterable, Mapping

Value = str | bool | int | float | datetime.date | None


def column(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Value) -> str:
    """Render a Python value as a SQL literal of the matching type."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    # Spark substitutes ${name} even inside string literals, so Unicode-escape the dollar sign.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def is_in(value: str, options: Iterable[Value]) -> str:
    """Build an IN predicate over literals. It evaluates to null for a null value."""
    return f"({value} IN ({', '.join(map(literal, options))}))"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. An empty input evaluates to true."""
    return f"({' AND '.join(f'({condition})' for condition in conditions) or 'true'})"


def case_when(cases: Mapping[str, Value], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the literal for the first matching condition."""
    branches = [
        f"WHEN {condition} THEN {literal(result)}"
        for condition, result in cases.items()
    ]
    return f"CASE {' '.join(branches)} ELSE {otherwise} END" if branches else otherwise


def lookup(value: str, mapping: Mapping[Value, Value], otherwise: str = "NULL") -> str:
    """Build a CASE expression that looks up a value in a small static mapping."""
    return case_when(
        {f"{value} = {literal(k)}": v for k, v in mapping.items()}, otherwise
    )


def array(exprs: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(exprs)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct with one named field per expression."""
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def rows(records: Iterable[Mapping[str, str]]) -> str:
    """Explode each input row into one row per record. Records map column names to expressions."""
    return f"inline({array(map(struct, records))})"


def count_where(condition: str) -> str:
    """Count the rows that match a condition. Also valid as an observed metric."""
    return f"count(if({condition}, 1, NULL))"


def total(value: str) -> str:
    """Sum an expression, returning 0 instead of null for empty or all-null input."""
    return f"coalesce(sum({value}), 0)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
