"""Strict parsing of a single CSV line.

Spark's CSV reader silently repairs stray quotes and applies one header to every file. Headers vary
between input files and malformed lines must be reported, so lines are split with SQL expressions.
Possessive quantifiers keep regex matching linear regardless of field length.
"""

from gatelag.functions.sql import literal

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def split_csv_line(line: str) -> str:
    """Split a line into fields, preserving quotes. An unclosed or misplaced quote yields null."""
    fields = f"regexp_extract_all(concat({line}, ','), {literal(f'({_FIELD}),')}, 1)"
    return f"if({line} RLIKE {literal(_LINE)}, {fields}, NULL)"


def unquote_field(field: str) -> str:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""
