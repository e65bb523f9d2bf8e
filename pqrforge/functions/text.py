"""Column expressions for parsing and cleaning text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space removed by ``trim_ws``: space, tab, line feed, carriage return,
#: vertical tab and form feed (the characters Python's ``str.strip`` removes
#: from ASCII text).
WHITE_SPACE = " \t\n\r\x0b\x0c"

#: A decimal number: optional sign, digits with an optional fraction (or a
#: bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

#: Stand-alone tokens that topology lines use as punctuation and that the
#: tokeniser drops: semicolon, hash, colon and ellipsis.
PUNCTUATION_TOKENS = (";", "#", ":", "...")


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove white space (carriage returns included) from both ends."""
    # Mostly these are spaces, and those alone go several times as fast.
    return F.trim(F.trim(col_(c)), F.lit(WHITE_SPACE))


def ltrim_ws(c: Column | str) -> Column:
    return F.ltrim(col_(c), F.lit(WHITE_SPACE))


def null_if_empty(c: Column) -> Column:
    return F.when(c != "", c)


def text_field(c: Column | str) -> Column:
    """A trimmed text field; the empty string becomes NULL."""
    return null_if_empty(trim_ws(c))


def is_number(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number (NULL for NULL input)."""
    return trim_ws(c).rlike(NUMBER_PATTERN)


def is_integer(c: Column | str) -> Column:
    return trim_ws(c).rlike(INTEGER_PATTERN)


def double_of(trimmed: Column) -> Column:
    """A text without white space around it as a double, NULL when it is not a number."""
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def long_of(trimmed: Column) -> Column:
    """A text without white space around it as a 64-bit integer, NULL when it is not an integer."""
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))


def to_double(c: Column | str) -> Column:
    """The trimmed text as a double, NULL when it is not a number."""
    return double_of(trim_ws(c))


def to_long(c: Column | str) -> Column:
    """The trimmed text as a 64-bit integer, NULL when it is not an integer."""
    return long_of(trim_ws(c))


def tokens(c: Column | str) -> Column:
    """Split on runs of white space and drop the punctuation tokens.

    A trailing comment's words therefore stay data (``... 28.08 ; Si`` yields
    ``Si`` as a token).
    """
    arr = F.split(trim_ws(c), r"\s+")
    for tok in ("",) + PUNCTUATION_TOKENS:
        arr = F.array_remove(arr, tok)
    return arr


def token(arr: Column, i: int) -> Column:
    """The ``i``-th token (1-based), NULL when the line has fewer."""
    return F.get(arr, i - 1)


def remove_literal(c: Column | str, text: str) -> Column:
    """Remove every non-overlapping occurrence of ``text``, left to right."""
    return F.replace(col_(c), F.lit(text), F.lit(""))


#: A double-quoted span: a quote, the shortest run without a quote or a line
#: feed, and the closing quote.
QUOTED_SPAN_PATTERN = '"([^"\\n]*)"'


def quoted_spans(c: Column | str) -> Column:
    """All double-quoted spans of the text, in order (an array)."""
    return F.regexp_extract_all(col_(c), F.lit(QUOTED_SPAN_PATTERN), 1)


def normalize_label(c: Column | str) -> Column:
    """Keep ASCII letters and digits; inner runs of anything else become ``_``.

    Runs at either end are removed, so ``--a b__c!!`` becomes ``a_b_c``.  Every
    run first becomes one underscore and the underscores left at the ends are
    then trimmed, which is the same as removing the end runs.
    """
    joined = F.regexp_replace(col_(c), r"[^a-zA-Z0-9]+", "_")
    return F.btrim(joined, F.lit("_"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_(ts)) / F.lit(3600)) * F.lit(3600))


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC unless the text names its own offset."""
    zoned = re.search(r"(Z|[+-][0-9]{2}:?[0-9]{2})$", text.strip())
    return F.lit(text if zoned else text.strip() + "Z").cast("timestamp")
