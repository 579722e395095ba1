"""Date and time column expressions for calendar text and chat epochs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_SLASH = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})$"
_EPOCH_NTZ = dt.datetime(1970, 1, 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_calendar_date(text: str | Column, strict: bool = False) -> Column:
    """Parse 'M/D/YYYY' (month first) or 'YYYY-MM-DD' into a date.

    Surrounding spaces are ignored. Blank text, words and impossible days give null;
    with ``strict`` any non-blank text that does not parse raises an error instead.
    """
    t = F.trim(_col(text))
    slash = F.regexp_extract(t, _SLASH, 0) != ""
    iso = F.regexp_extract(t, _ISO, 0) != ""
    normal = (
        F.when(
            slash,
            F.concat_ws(
                "-",
                F.regexp_extract(t, _SLASH, 3),
                F.lpad(F.regexp_extract(t, _SLASH, 1), 2, "0"),
                F.lpad(F.regexp_extract(t, _SLASH, 2), 2, "0"),
            ),
        ).when(iso, t)
    )
    parsed = F.try_to_date(normal, "yyyy-MM-dd")
    if not strict:
        return parsed
    return F.when(
        parsed.isNull() & t.isNotNull() & (t != ""),
        F.raise_error(F.concat(F.lit("unreadable calendar date: "), t)),
    ).otherwise(parsed)


def midnight(day: dt.date) -> Column:
    """The given day at 00:00 as a zone-less timestamp literal."""
    return F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp_ntz")


def epoch_micros(text: str | Column) -> Column:
    """Epoch seconds text as whole microseconds (null when not a number or out of range)."""
    dec = _col(text).try_cast("decimal(22,6)")
    return (dec * F.lit(1_000_000)).try_cast("bigint")


def epoch_to_ntz(text: str | Column) -> Column:
    """Epoch seconds written as text to a UTC wall-clock ``timestamp_ntz``, to the microsecond."""
    return F.timestamp_add("MICROSECOND", epoch_micros(text), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def archive_day_label(day: dt.date) -> str:
    """The day before ``day`` as d-M-yyyy without zero padding, e.g. '12-1-2026'."""
    prev = day - dt.timedelta(days=1)
    return f"{prev.day}-{prev.month}-{prev.year}"
