"""UTC calendar parts of instants and parsing of the exported text dates.

Parts are computed from epoch microseconds, so they do not depend on the session
time zone, and period filters are instant literals, so Parquet receives a plain
range it can push down (a ``date_format`` comparison would hide it).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000
_UTC = _dt.timezone.utc


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts) -> Column:
    """Hour of day 0-23 of an instant, in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def hour_number(ts) -> Column:
    """Whole hours since the epoch."""
    return F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR)


def utc_date(ts) -> Column:
    """Calendar date of an instant, in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def hour12_label(ts) -> Column:
    """Two-digit 12-hour clock label '01'..'12' (00:xx and 12:xx give '12', 13:xx gives '01')."""
    h = utc_hour(ts)
    return F.lpad((F.pmod(h + 11, F.lit(12)) + 1).cast("string"), 2, "0")


def hour24_label(ts) -> Column:
    """Two-digit 24-hour clock label '00'..'23'."""
    return F.lpad(utc_hour(ts).cast("string"), 2, "0")


def hour_label(ts, clock: int = 12) -> Column:
    if clock == 12:
        return hour12_label(ts)
    if clock == 24:
        return hour24_label(ts)
    raise ValueError("clock must be 12 or 24")


def iso_weekday(day) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(_col(day)) + 1).cast("int")


def utc_instant(year: int, month: int, day: int = 1) -> _dt.datetime:
    return _dt.datetime(year, month, day, tzinfo=_UTC)


def month_tail(year: int, month: int, first_day: int) -> tuple[_dt.datetime, _dt.datetime]:
    """[first_day 00:00, first instant of the next month) in UTC."""
    start = utc_instant(year, month, first_day)
    end = utc_instant(year + (month == 12), month % 12 + 1, 1)
    return start, end


def in_period(ts, start: _dt.datetime, end: _dt.datetime) -> Column:
    """Half-open instant range; NULL times are out."""
    c = _col(ts)
    return (c >= F.lit(start)) & (c < F.lit(end))


# Exported trip times look like 2/22/2015 9:05: month, day and hour without leading
# zeros, two-digit minutes, 24-hour clock.
_WALLCLOCK = r"^([1-9]|1[0-2])/([1-9]|[12][0-9]|3[01])/([0-9]{4}) ([0-9]|1[0-9]|2[0-3]):([0-5][0-9])$"
# Exported day text looks like 2/22/2015.
_DAYTEXT = r"^([1-9]|1[0-2])/([1-9]|[12][0-9]|3[01])/([0-9]{4})$"


def wallclock(text) -> Column:
    """Parse 'M/D/YYYY H:MM' as a wall-clock time (taken as UTC); NULL unless form and date are valid."""
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _WALLCLOCK, i).cast("int")

    ok = t.rlike(_WALLCLOCK)
    return F.when(ok, F.try_make_timestamp(part(3), part(1), part(2), part(4), part(5), F.lit(0), F.lit("UTC")))


def wallclock_hour(text) -> Column:
    """The H field of 'M/D/YYYY H:MM' (0-23), NULL when the text does not match the form."""
    t = _col(text)
    return F.when(t.rlike(_WALLCLOCK), F.regexp_extract(t, _WALLCLOCK, 4).cast("int"))


def day_of_text(text) -> Column:
    """Date of 'M/D/YYYY' or of the date part of 'M/D/YYYY H:MM'; NULL when invalid."""
    t = F.substring_index(_col(text), " ", 1)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _DAYTEXT, i).cast("int")

    stamp = F.try_make_timestamp_ntz(part(3), part(1), part(2), F.lit(0), F.lit(0), F.lit(0))
    return F.when(t.rlike(_DAYTEXT), stamp.cast("date"))


def epoch_seconds_to_timestamp(seconds) -> Column:
    """Fractional epoch seconds to an instant, rounded to the nearest microsecond."""
    return F.timestamp_micros(F.round(_col(seconds) * 1_000_000).cast("long"))


def timestamp_to_epoch_seconds(ts) -> Column:
    return F.unix_micros(_col(ts)) / 1_000_000.0
