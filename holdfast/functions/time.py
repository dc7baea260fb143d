"""UTC date arithmetic.

Spark's calendar functions on timestamps depend on the session time zone. These helpers use
epoch microseconds instead, so results are the same in every session.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.arrays import constant_array

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
DAY_MICROS = 86_400_000_000
RESOLUTION_MICROS = {"s": 1_000_000, "ms": 1_000, "us": 1}

# Options that make Spark's CSV and JSON writers preserve microsecond precision.
LOSSLESS_TIMESTAMPS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_FREQUENCY_PREDICATES = {
    "daily": lambda moment: True,
    "weekly": lambda moment: moment.weekday() == 0,
    "monthly": lambda moment: moment.day == 1,
}


def as_instant(moment: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight UTC; naive datetimes raise ``ValueError``."""
    if not isinstance(moment, datetime):
        return datetime(moment.year, moment.month, moment.day, tzinfo=timezone.utc)
    if moment.tzinfo is None:
        raise ValueError(f"{moment} has no time zone")
    return moment.astimezone(timezone.utc)


def to_micros(moment: date | datetime) -> int:
    """Convert a date or datetime to epoch microseconds."""
    return (as_instant(moment) - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def datetime_range(
    start: date | datetime, end: date | datetime, frequency: str = "weekly"
) -> list[datetime]:
    """Return every day, Monday or first of the month in ``[start, end]``, at the time of day of ``start``."""
    start, end = as_instant(start), as_instant(end)
    days = (start + timedelta(days=offset) for offset in range((end - start).days + 1))
    return [moment for moment in days if _FREQUENCY_PREDICATES[frequency](moment)]


def timestamp_literal(moment: date | datetime) -> Column:
    """Build a timestamp literal."""
    return F.expr(f"timestamp_micros({to_micros(moment)})")


def explode_timestamps(moments: Sequence[datetime]) -> Column:
    """Explode each row into one row per timestamp in ``moments``."""
    return F.explode(constant_array(map(as_instant, moments), "timestamp"))


def explode_timestamps_near_range(
    moments: Sequence[datetime], start: Column, end: Column
) -> Column:
    """Explode each row into one row per timestamp in ``moments`` between ``start`` and ``end``.

    Bounds are widened to whole UTC days, so results may fall up to a day outside the range.
    A null bound is treated as unbounded.
    """
    sorted_timestamps = sorted(map(as_instant, moments))
    days = [to_micros(moment) // DAY_MICROS for moment in sorted_timestamps]
    day_range = range(days[0], days[-1] + 2) if days else range(1)
    offsets_by_day = constant_array(
        [bisect_left(days, day) for day in day_range], "int"
    )

    def count_before(bound: Column, day_offset: int, default_day: int) -> Column:
        day = F.coalesce(
            F.floor(F.unix_micros(bound) / DAY_MICROS) + day_offset, F.lit(default_day)
        )
        return F.get(
            offsets_by_day,
            F.greatest(
                F.least(day, F.lit(day_range[-1])) - day_range[0], F.lit(0)
            ).cast("int"),
        )

    start_index = count_before(start, 0, day_range[0])
    end_index = count_before(end, 1, day_range[-1])
    length = F.greatest(end_index - start_index, F.lit(0))
    return F.explode(
        F.slice(constant_array(sorted_timestamps, "timestamp"), start_index + 1, length)
    )


def add_days(timestamp_col: str, days: int) -> Column:
    """Add a number of 24-hour days to a timestamp column."""
    return F.expr(
        f"timestamp_micros(unix_micros({timestamp_col}) + {days * DAY_MICROS})"
    )


def _floor_micros_sql(timestamp_col: str, unit_micros: int) -> str:
    micros = f"unix_micros({timestamp_col})"
    return f"({micros} - pmod({micros}, {unit_micros}))"


def truncate_timestamp(timestamp_col: str, resolution: str) -> Column:
    """Truncate a timestamp column to seconds (``s``), milliseconds (``ms``) or microseconds (``us``)."""
    return F.expr(
        f"timestamp_micros({_floor_micros_sql(timestamp_col, RESOLUTION_MICROS[resolution])})"
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC calendar date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(int({_floor_micros_sql(timestamp_col, DAY_MICROS)} div {DAY_MICROS}))"
    )


def utc_midnight(date_col: Column | str) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return F.timestamp_micros(F.unix_date(date_col) * DAY_MICROS)


def parse_compact_date(name: str) -> Column:
    """Parse a ``yyyyMMdd`` integer column, returning null for values that are not valid eight-digit dates."""
    year = f"int({name} div 10000)"
    month = f"int({name} div 100 % 100)"
    day = f"int({name} % 100)"
    date_sql = f"date(try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0))"
    return F.expr(
        f"CASE WHEN {name} >= 10000000 AND {name} <= 99999999 THEN {date_sql} END"
    )


def calendar_week(timestamp_col: str) -> Column:
    """Return the start date of the Monday-to-Sunday week containing the timestamp."""
    return F.trunc(utc_date(timestamp_col), "week")


def period_start(timestamp_col: str, period: str) -> Column:
    """Return the start date of the scoring period containing the timestamp. Scoring weeks run Tuesday to Monday."""
    day = utc_date(timestamp_col)
    if period == "weekly":
        return F.date_add(F.trunc(F.date_sub(day, 1), "week"), 1)
    return F.trunc(day, "month") if period == "monthly" else day
