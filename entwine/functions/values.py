"""Scalar normalisation as native column expressions: numbers from text and ISO timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space trimmed from number text: space, tab, LF, VT, FF, CR.
ASCII_SPACE_EDGES = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"

# An optionally signed decimal number with optional fraction and exponent, ASCII digits only.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO-8601 date, alone or with a time after 'T' or a space: HH:MM, optional seconds and fraction,
# optional zone Z, +HH, -HH, +HH:MM or -HH:MM.
ISO_DATETIME_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                     r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:[0-9]{2})?)?)?\z")

# The ISO text form of an instant in UTC, truncated to milliseconds.
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# The text form of a watermark: microseconds and an explicit UTC offset.
WATERMARK_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def trim_ascii(text: Column) -> Column:
    return F.regexp_replace(text, ASCII_SPACE_EDGES, "")


def number_from_text(text: Column) -> tuple[Column, Column]:
    """(value, is_error) for number text: NULL or '' give 0, decimal text its finite value."""
    trimmed = trim_ascii(text)
    empty = text.isNull() | (trimmed == F.lit(""))
    parsed = F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))
    finite = parsed.isNotNull() & ~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf")))
    value = F.when(empty, F.lit(0.0)).when(finite, parsed)
    is_error = ~empty & ~F.coalesce(finite, F.lit(False))
    return value, is_error


def iso_millis(ts: Column) -> Column:
    """UTC ISO text with milliseconds; the session time zone is UTC (see ``session.prepare``)."""
    return F.date_format(ts, ISO_MILLIS_FORMAT)


def iso_midnight(day: Column) -> Column:
    """A date as the ISO text of its UTC midnight."""
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T00:00:00.000Z"))


def timestamp_from_text(text: Column) -> Column:
    """A real instant from ISO-8601 text (no zone means UTC), else NULL."""
    with_seconds = F.regexp_replace(text, r"^(.{10}[T ]\d\d:\d\d)(?!:)", "$1:00")
    return F.when(text.rlike(ISO_DATETIME_TEXT), with_seconds.try_cast("timestamp"))


def watermark_from_text(text: Column) -> Column:
    """A saved watermark as a timestamp; NULL for NULL, '' or unreadable text."""
    return F.when(text.isNotNull() & (F.trim(text) != ""), F.trim(text).try_cast("timestamp"))


def watermark_text(ts: Column) -> Column:
    """Watermark text that reads back to exactly the same microsecond; '' for NULL."""
    return F.coalesce(F.concat(F.date_format(ts, WATERMARK_FORMAT), F.lit("+00")), F.lit(""))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Elapsed seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
