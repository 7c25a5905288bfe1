"""Dates and times: partial release dates, epoch seconds, calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates outside this range are treated as invalid (the range of a nanosecond timestamp).
MIN_DATE = "1677-09-22"
MAX_DATE = "2262-04-11"

_YEAR = r"\A[0-9]{4}\z"
_MONTH = r"\A[0-9]{4}-[0-9]{2}\z"
_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines), not only spaces."""
    return F.regexp_replace(_c(col), r"\A\s+|\s+\z", "")


def date_shape(col: Column | str) -> Column:
    """'year', 'month' or 'day' for a whole-value ASCII ``YYYY``, ``YYYY-MM`` or
    ``YYYY-MM-DD`` after stripping white space; null for any other text."""
    s = strip_whitespace(col)
    return (
        F.when(s.rlike(_YEAR), F.lit("year"))
        .when(s.rlike(_MONTH), F.lit("month"))
        .when(s.rlike(_DAY), F.lit("day"))
    )


def normalize_partial_date(col: Column | str) -> Column:
    """Pad ``YYYY`` to ``YYYY-01-01`` and ``YYYY-MM`` to ``YYYY-MM-01``; keep ``YYYY-MM-DD``;
    null for anything else. Only the shape is checked here, not the calendar."""
    s = strip_whitespace(col)
    shape = date_shape(col)
    return (
        F.when(shape == "year", F.concat(s, F.lit("-01-01")))
        .when(shape == "month", F.concat(s, F.lit("-01")))
        .when(shape == "day", s)
    )


def parse_date_or_null(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a DATE; impossible or out-of-range dates become null."""
    d = F.try_to_date(_c(col), "yyyy-MM-dd")
    in_range = d.between(F.lit(MIN_DATE).cast("date"), F.lit(MAX_DATE).cast("date"))
    return F.when(in_range, d)


def repair_release_date(col: Column | str) -> Column:
    """Partial release date text to a DATE: pad, then parse with the range guard."""
    return parse_date_or_null(normalize_partial_date(col))


def release_date_outcome(col: Column | str) -> Column:
    """How a raw release date fares under repair: 'null', 'year', 'month', 'day',
    'bad_shape' or 'invalid_date'."""
    c = _c(col)
    shape = date_shape(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(shape.isNull(), F.lit("bad_shape"))
        .when(repair_release_date(c).isNull(), F.lit("invalid_date"))
        .otherwise(shape)
    )


def epoch_to_timestamp(col: Column | str) -> Column:
    """Unix epoch seconds to a zone-less TIMESTAMP_NTZ holding UTC wall time.

    Computed as an offset from the epoch in NTZ arithmetic, so the session time zone never
    shifts the result.
    """
    return F.timestamp_add("SECOND", _c(col), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def timestamp_to_date(col: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_c(col))


def wall_micros(col: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall time, whatever the session's time zone."""
    c = _c(col)
    seconds = F.datediff(c, F.lit("1970-01-01").cast("date")).cast("long") * 86_400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
