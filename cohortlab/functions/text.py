"""Text cleaning expressions and patterns for parsing numbers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.functions.columns import sql_string_literal

# The 25 code points with the Unicode property White_Space.
ASCII_WHITE_SPACE = " \t\n\v\f\r"
WHITE_SPACE = ASCII_WHITE_SPACE + (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

QUESTION_MARK = "?"

# Missing-value markers for stored records, and the extended set for raw input files.
MISSING_VALUE_MARKERS = ("", QUESTION_MARK)
FILE_MISSING_VALUE_MARKERS = ("", QUESTION_MARK, "NA", "None", "NaN", "null")

INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    # btrim scans the whole trim set at both ends of every value, so use the smaller set for ASCII text.
    is_ascii = F.equal_null(F.octet_length(text), F.length(text))
    return F.btrim(
        text,
        F.call_function("if", is_ascii, F.lit(ASCII_WHITE_SPACE), F.lit(WHITE_SPACE)),
    )


def strip_sql(expr: str) -> str:
    """Return the SQL equivalent of ``strip`` for the SQL expression ``expr``."""
    ascii_chars = sql_string_literal(ASCII_WHITE_SPACE)
    unicode_chars = sql_string_literal(WHITE_SPACE)
    return f"btrim({expr}, if(octet_length({expr}) <=> length({expr}), {ascii_chars}, {unicode_chars}))"


def null_if_in(text: Column, markers: Iterable[str] = MISSING_VALUE_MARKERS) -> Column:
    """Replace values that exactly match one of ``markers`` with null. ``text`` is evaluated only once."""
    for marker in markers:
        text = F.nullif(text, F.lit(marker))
    return text


def clean_text(text: Column | str) -> Column:
    """Trim whitespace and replace missing-value markers with null."""
    return null_if_in(strip(text))
