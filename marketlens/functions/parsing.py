"""Parsing and time arithmetic as built-in column expressions.

Every expression here is independent of the session time zone: instants
are parsed with an explicit offset, and dates, hours and text renderings
are computed from epoch seconds, so the same job gives the same answer on
any cluster configuration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or exponent text, e.g. "58.56", "7", "1.46e+10".
_NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# ISO-8601 instant with a 'Z' offset and up to six fraction digits.
_ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_double(c: Column | str) -> Column:
    """Quote text as a double: numbers parse, 'NaN' is NaN, anything else is NULL."""
    c = _col(c)
    return (
        F.when(c == "NaN", F.lit(float("nan")))
        .when(c.rlike(_NUMBER_TEXT), c.try_cast("double"))
    )


def iso_utc_timestamp(c: Column | str) -> Column:
    """ISO-8601 text with offset Z as an instant; NULL when missing or unparsable."""
    return F.try_to_timestamp(_col(c), F.lit(_ISO_UTC_PATTERN))


def epoch_second(ts: Column | str) -> Column:
    """Whole epoch second of an instant (floor)."""
    return F.unix_seconds(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour containing an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)) * F.lit(3600))


def bucket_start(ts: Column | str, interval_seconds: int) -> Column:
    """Start of the interval-wide epoch bucket containing an instant."""
    k = F.floor(F.unix_seconds(_col(ts)) / F.lit(interval_seconds))
    return F.timestamp_seconds(k * F.lit(interval_seconds))


def epoch_text(seconds: Column | str) -> Column:
    """Epoch seconds rendered as UTC text 'yyyy-MM-dd HH:mm:ss'."""
    s = _col(seconds).cast("long")
    day = F.floor(s / F.lit(86400))
    rest = s - day * F.lit(86400)
    return F.when(s.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.floor(rest / F.lit(3600)).cast("int"),
        F.floor(F.pmod(rest, F.lit(3600)) / F.lit(60)).cast("int"),
        F.pmod(rest, F.lit(60)).cast("int"),
    ))
