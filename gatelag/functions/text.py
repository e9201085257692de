"""String cleaning expressions for whitespace, missing-value markers and place names."""

from gatelag.functions.sql import is_in, literal

# Unicode whitespace characters, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers written by spreadsheets and CSV exporters. Matched before trimming.
NA_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Placeholders for unknown values from manual entry or upstream systems. Matched after trimming.
PLACEHOLDERS = ("", "NA", "N/A", "NULL", "NONE", "UNKNOWN", "nan", "NaN", "null")

_PADDED_PATTERN = r"(?s)\A(?:\p{IsWhite_Space}|.*+(?<=\p{IsWhite_Space}))"
_AFTER_WORD_BREAK = r"(?<=[^\p{L} ])"
_TITLE_CASE_PATTERN = r"\A(?:[A-Z]\p{Ll}*+(?!\p{L})|[ -@])*+\z"


def trimmed(text: str) -> str:
    """Strip leading and trailing whitespace. Spark's `trim` would leave tabs in place."""
    return f"if({_is_padded(text)}, {strip_padding(text)}, {text})"


def strip_padding(text: str) -> str:
    """Trim text that is known to be padded. Slower than `trimmed` on unpadded text."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def is_blank(text: str) -> str:
    """Check whether text is null, empty or whitespace-only."""
    return f"coalesce({trimmed(text)} = '', true)"


def is_na_marker(text: str) -> str:
    """Check whether text exactly matches an NA marker."""
    return is_in(text, NA_MARKERS)


def is_placeholder(text: str) -> str:
    """Check whether the trimmed text is a placeholder."""
    return is_in(trimmed(text), PLACEHOLDERS)


def nullify_na_marker(text: str) -> str:
    """Replace NA markers with null, leaving other values unchanged."""
    return f"if({is_na_marker(text)}, NULL, {text})"


def typed_text(text: str) -> str:
    """Trim text, replacing NA markers and placeholders with null."""
    padded_expr = (
        f"if({is_in(strip_padding(text), PLACEHOLDERS)}, NULL, {strip_padding(text)})"
    )
    unpadded_expr = f"if({is_in(text, NA_MARKERS + PLACEHOLDERS)}, NULL, {text})"
    return f"if({_is_padded(text)}, {padded_expr}, {unpadded_expr})"


def title_case(text: str) -> str:
    """Capitalise each run of letters: `o'hare/fort worth` becomes `O'Hare/Fort Worth`.

    `initcap` starts a word only after a space, so the text is cut after every other non-letter.
    Most names are delivered in title case and are spared that.
    """
    segments = f"split({text}, {literal(_AFTER_WORD_BREAK)})"
    title_cased = f"array_join(transform({segments}, piece -> initcap(piece)), '')"
    return f"if({text} RLIKE {literal(_TITLE_CASE_PATTERN)}, {text}, {title_cased})"


def before_comma(text: str) -> str:
    """Return the substring before the first comma, or the whole string if there is no comma."""
    return f"substring_index({text}, ',', 1)"


def after_comma(text: str) -> str:
    """Return the substring after the first comma, or null if there is no comma."""
    return f"substr({text}, nullif(instr({text}, ','), 0) + 1)"


def _is_padded(text: str) -> str:
    return f"{text} RLIKE {literal(_PADDED_PATTERN)}"
