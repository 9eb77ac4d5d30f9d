"""Trimming, splitting and strict number parsing for raw text fields.

Numbers are validated by regex before casting. Spark's casts accept more than the file formats allow
(``NaN``, ``1e3``), and a failing ``try_cast`` costs a hundred times as much as a failing match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separator control characters, matching Python's ``str.strip``.
WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
WHITESPACE_PATTERN = f"[{WHITESPACE_CHARS}]"
INTEGER = "[+-]?[0-9]{1,9}"
DECIMAL_PATTERN = rf"{INTEGER}(?:\.[0-9]+)?"


def padded(pattern: str) -> str:
    """Build a regex that matches ``pattern`` with optional surrounding whitespace."""
    return f"{WHITESPACE_PATTERN}*+{pattern}{WHITESPACE_PATTERN}*+"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return text.rlike(rf"\A{WHITESPACE_PATTERN}*+\z")


def slice_chars(text: Column, start: int, end: int | None = None) -> Column:
    """Return code points ``start`` to ``end`` (1-based, inclusive), or the rest of the text if ``end`` is omitted."""
    return (
        F.substr(text, F.lit(start))
        if end is None
        else F.substring(text, start, end - start + 1)
    )


def extract_full_match(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise null."""
    return F.nullif(
        F.regexp_extract(text, rf"\A{padded(f'({pattern})')}\z", 1), F.lit("")
    )


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and one to nine digits as an int."""
    return extract_full_match(text, INTEGER).cast("int")


def parse_decimal(text: Column) -> Column:
    """Parse an integer with an optional fractional part as a double."""
    return extract_full_match(text, DECIMAL_PATTERN).cast("double")


def replace_non_ascii(text: Column) -> Column:
    """Replace non-ASCII characters with spaces, so casts can trim them and byte offsets equal character offsets."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, text).otherwise(F.regexp_replace(text, r"\P{ASCII}", " "))


def split_on_commas(text: Column) -> Column:
    """Split on commas and trim each field. Empty fields are preserved and quotes are treated as literal text."""
    trimmed = F.regexp_replace(
        strip(text),
        f"(?:(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++)?,{WHITESPACE_PATTERN}*+",
        ",",
    )
    return F.split(F.when(text.rlike(r"\A[!-~]*+\z"), text).otherwise(trimmed), ",")


def split_on_whitespace(text: Column) -> Column:
    """Split on runs of whitespace. Printable ASCII is split without a regex."""
    regex_tokens = F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)
    return F.when(
        text.rlike(r"\A[ -~]*+\z"), F.array_remove(F.split(text, " "), "")
    ).otherwise(regex_tokens)


def get_comma_field(text: Column, position: int) -> Column:
    """Return the untrimmed comma-separated field at ``position`` (1-based), or an empty string if it is missing."""
    padded_text = F.concat(text, F.lit("," * position))
    return F.substring_index(F.substring_index(padded_text, ",", position), ",", -1)
