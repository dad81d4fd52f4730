"""Strict parsing of numbers written as text.

A value parses when, after trimming ASCII white space, it is a finite decimal number: an
optional sign, ASCII digits with an optional fraction, and an optional exponent. Anything else
(``NA``, ``1,234.50``, full-width digits, ``0x1F``, ``NaN``, ``1e400`` which overflows) does
not parse. The checks are column expressions, so they run in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, line feed, carriage return, form feed,
# vertical tab.
ASCII_WHITESPACE = " \t\n\r\f\u000b"

# A finite decimal number with optional sign, fraction and exponent (Java regex; \d is ASCII, and
# \z is the very end, where $ would also match before a last line break).
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Runs of ASCII white space; Java's \s without UNICODE_CHARACTER_CLASS is exactly that set.
WHITESPACE_RUN = r"\s+"


def ascii_trim(col: Column) -> Column:
    """Trim ASCII white space from both ends (no-break spaces are kept)."""
    return F.trim(col, F.lit(ASCII_WHITESPACE))


def parse_decimal(col: Column) -> Column:
    """The value as a double if its trimmed text is a finite decimal number, else null."""
    text = ascii_trim(col)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_status(col: Column) -> Column:
    """'missing' (null or blank), 'malformed' (present, not a number) or 'parsed'."""
    text = ascii_trim(col)
    return (
        F.when(col.isNull() | (text == ""), F.lit("missing"))
        .when(parse_decimal(col).isNull(), F.lit("malformed"))
        .otherwise(F.lit("parsed"))
    )


def non_blank_tokens(col: Column) -> Column:
    """Maximal runs of characters other than ASCII white space, in order."""
    return F.filter(F.split(col, WHITESPACE_RUN), lambda t: t != "")
