"""UTC calendar fields and timestamp parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

SECOND_MICROS = 1_000_000
HOUR_MICROS = 3600 * SECOND_MICROS
DAY_MICROS = 24 * HOUR_MICROS

_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"
# Inclusive range of epoch seconds for the years 1 to 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def time_bucket_sql(micros: str, bucket_micros: int) -> str:
    """Return SQL for the bucket index of ``micros``. Unlike a plain ``div`` it floors, so it is correct before 1970."""
    return f"(({micros}) - pmod({micros}, {bucket_micros}L)) div {bucket_micros}L"


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int({time_bucket_sql(f'unix_micros({timestamp})', DAY_MICROS)}))"
    )


def utc_year(timestamp: str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_day(timestamp))


def floor_to_decade(year: str) -> Column:
    """Round the year down to a multiple of ten."""
    return expr(f"{year} - pmod({year}, 10)")


def whole_seconds_between(start: str, end: str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return expr(
        time_bucket_sql(f"unix_micros({end}) - unix_micros({start})", SECOND_MICROS)
    )


def parse_utc(text: str, allow_fraction: bool = False) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss', with a space or T separator, as UTC.

    Fractional seconds, if allowed, are truncated. Invalid timestamps become null.
    """
    pattern = _DATETIME_PATTERN + (r"(\.\d+)?" if allow_fraction else "")
    return expr(
        rf"if({text} RLIKE r'\A{pattern}\z', try_cast(concat(left({text}, 19), 'Z') AS timestamp), NULL)"
    )


def parse_zoned(text: str) -> Column:
    """Parse like :func:`parse_utc`, but keep fractional seconds and accept a 'Z' or an offset such as '+03:00'."""
    local_pattern = rf"\A{_DATETIME_PATTERN}(\.\d+)?"
    zoned_sql = (
        rf"CASE WHEN {text} RLIKE r'{local_pattern}\z' THEN concat({text}, 'Z') "
    )
    zoned_sql += (
        rf"WHEN {text} RLIKE r'{local_pattern}(Z|[+-]\d\d:\d\d)\z' THEN {text} END"
    )
    return expr(f"try_cast({zoned_sql} AS timestamp)")


def from_epoch_millis(millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp, floored to the second. Null outside the years 1 to 9999."""
    seconds = f"floor({millis} / 1000)"
    return expr(
        f"timestamp_seconds(if({seconds} BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}, {seconds}, NULL))"
    )
