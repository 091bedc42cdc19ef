"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone
from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400

# IANA names with a fixed offset, which Spark accepts although the JVM does not list them.
_FIXED_OFFSET_ZONES = ("EST", "HST", "MST")


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time(), timezone.utc)


def parse_day(text: Column) -> Column:
    """Parse `text` as a yyyy-MM-dd date, or return null if invalid. Stricter than a plain cast."""
    return F.when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp. A cast would use the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return month_start(utc_day(instant))


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def is_month_start(day: Column | str) -> Column:
    return F.dayofmonth(day) == 1


def month_number(day: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_from_number(month_index: Column) -> Column:
    """Convert a `month_number` value back to the first day of its month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )


def to_local_date(spark: SparkSession, instant: str, zone_col: str) -> Column:
    """Return the date of column `instant` in the time zone in `zone_col`, or in UTC if unknown."""
    is_known_zone = F.expr(f"`{zone_col}` IN ({_timezone_sql_literals(spark)})")
    local_ts = F.from_utc_timestamp(instant, F.col(zone_col))
    return utc_day(F.when(is_known_zone, local_ts).otherwise(F.col(instant)))


@lru_cache(maxsize=1)
def _timezone_sql_literals(spark: SparkSession) -> str:
    """Return the JVM's time zone IDs as SQL literals. Converting to any other ID fails the task."""
    zone_ids_text = spark.sql(
        "SELECT reflect('java.time.ZoneId', 'getAvailableZoneIds')"
    ).first()[0]
    zone_ids = sorted({*zone_ids_text.strip("[]").split(", "), *_FIXED_OFFSET_ZONES})
    return ", ".join(f"'{zone_id}'" for zone_id in zone_ids)
