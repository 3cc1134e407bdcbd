"""Date and wall-clock timestamp expressions, all independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    hour,
    lit,
    month,
    pmod,
    regexp_replace,
    substring_index,
    trim,
    trunc,
    when,
    year,
)

from lendhouse.functions.numbers import truncating_div

# Formats of manually entered dates. Month-first is the fallback for values that cannot be day-first.
DATE_FORMATS = ("yyyy-M-d", "yyyy/M/d", "d.M.yyyy", "d/M/yyyy", "d-M-yyyy", "M/d/yyyy")

_DATE_PART_PATTERNS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "M": "(?<month>[0-9]{1,2})",
    "d": "(?<day>[0-9]{1,2})",
}
_EVENT_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def parse_mixed_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first format that matches and yields a valid date. Any trailing time is ignored.

    Each format consists of `yyyy`, `M`, `d` and separators.
    """
    date_text = substring_index(trim(text), " ", 1)
    candidates = []
    for date_format in formats:
        parts = [
            _DATE_PART_PATTERNS.get(part, re.escape(part))
            for part in re.split("(yyyy|M|d)", date_format)
        ]
        pattern = rf"\A{''.join(parts)}\z"
        iso_text = regexp_replace(date_text, pattern, "${year}-${month}-${day}")
        candidates.append(when(date_text.rlike(pattern), iso_text.try_cast("date")))
    return coalesce(*candidates)


def parse_event_time(text: Column) -> Column:
    """Parse a timestamp strictly as `yyyy-MM-dd HH:mm:ss`, returning null for any other input."""
    return when(text.rlike(_EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def date_literal(day: date) -> Column:
    """Return a date literal."""
    return lit(day.isoformat()).cast("date")


def day_start(day: date) -> Column:
    """Return the timestamp at the start of the given day."""
    return date_literal(day).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal."""
    return lit(duration)


def full_periods_between(start: Column, end: Column, period: timedelta) -> Column:
    """Count the full periods between two timestamps, truncating toward zero."""
    return truncating_div(end - start, interval_literal(period))


def duration_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods, not calendar days: 16 hours spanning midnight count as 0 days."""
    return full_periods_between(start, end, timedelta(days=1))


def period_index(time: Column, period: timedelta) -> Column:
    """Return the index of the tumbling window of length `period` that contains the timestamp."""
    return full_periods_between(day_start(date.min), time, period)


def age_years(birth_date: Column, as_of: date) -> Column:
    """Return the age in full years as of the given date, truncated toward zero."""

    def to_yyyymmdd(day: Column) -> Column:
        return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)

    return truncating_div(
        to_yyyymmdd(date_literal(as_of)) - to_yyyymmdd(birth_date), 10_000
    ).cast("int")


def age_band(age: Column) -> Column:
    """Round the age down to a multiple of ten."""
    return age - pmod(age, lit(10))


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which is affected by the session time zone and DST."""
    return time.cast("date").cast("timestamp_ntz") + hour(time) * interval_literal(
        timedelta(hours=1)
    )


def month_start(time: Column) -> Column:
    """Return the first day of the calendar month."""
    return trunc(time.cast("date"), "month")


def quarter_start(time: Column) -> Column:
    """Return the first day of the calendar quarter."""
    return trunc(time.cast("date"), "quarter")


def month_index(day: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(day) * 12 + month(day)
