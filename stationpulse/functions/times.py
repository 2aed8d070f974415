"""Time helpers that do not depend on the session time zone.

Feed times are UTC instants. Days and hours are computed from epoch
microseconds so a job gives the same UTC day whatever
``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000

# The feed's own update time: 'YYYY-MM-DD HH:MM:SS'.
FEED_TIME_TEXT = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"

# English month names, January to December, for display labels.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_US_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day (0-23) of a timestamp."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_US_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_US_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_US_PER_HOUR))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1e6)


# (start, length) of year, month, day, hour, minute and second in the
# fixed-width text 'YYYY-MM-DD HH:MM:SS'.
_FEED_TIME_FIELDS = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]


def _feed_part(text: Column, i: int) -> Column:
    """Field ``i`` (1 = year ... 6 = second) of a text already known to match
    the fixed-width feed time, cut by position rather than by regex."""
    start, length = _FEED_TIME_FIELDS[i - 1]
    return F.substring(text, start, length).cast("int")


def parse_feed_time(c: Column | str) -> Column:
    """A feed time text read as a UTC instant; null unless the text is exactly
    'YYYY-MM-DD HH:MM:SS' with a valid date and time."""
    text = _col(c)
    made = F.try_make_timestamp(
        _feed_part(text, 1), _feed_part(text, 2), _feed_part(text, 3),
        _feed_part(text, 4), _feed_part(text, 5), _feed_part(text, 6),
        F.lit("UTC"))
    return F.when(text.rlike(FEED_TIME_TEXT), made)


def month_name(month: Column) -> Column:
    """English month name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month)


def time_label_from_parts(year: Column, month: Column, day: Column,
                          hour: Column, minute: Column, second: Column) -> Column:
    """'March 4 2026, 7:5:9': month name, day, year, then unpadded
    hour:minute:second on a 24-hour clock."""
    return F.concat(
        month_name(month), F.lit(" "), day.cast("string"), F.lit(" "),
        year.cast("string"), F.lit(", "), hour.cast("string"), F.lit(":"),
        minute.cast("string"), F.lit(":"), second.cast("string"))


def timestamp_label(ts: Column | str) -> Column:
    """The footer label of a UTC instant."""
    us = F.unix_micros(_col(ts))
    days = F.floor(us / F.lit(_US_PER_DAY))
    day = F.date_from_unix_date(days.cast("int"))
    sod = F.floor((us - days * F.lit(_US_PER_DAY)) / F.lit(1_000_000))
    return time_label_from_parts(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(sod / 3600), F.floor(F.pmod(sod, F.lit(3600)) / 60), F.pmod(sod, F.lit(60)))


def feed_time_label(c: Column | str) -> Column:
    """The footer label of a feed time text, taken from its fields as written
    (no time-zone shift); null unless the text is a valid feed time."""
    text = _col(c)
    return F.when(
        parse_feed_time(text).isNotNull(),
        time_label_from_parts(*[_feed_part(text, i) for i in range(1, 7)]))
