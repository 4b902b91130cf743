"""Date and time arithmetic on ``timestamp_ntz`` values in UTC.

``date_trunc``, ``unix_timestamp`` and similar functions convert through the session time zone, which shifts
timestamps that fall in its daylight saving time (DST) gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def midnight_in_utc(day: Column, time_zone: str) -> Column:
    """Return the UTC timestamp at which ``day`` starts in ``time_zone``, accounting for DST."""
    return F.convert_timezone(F.lit(time_zone), F.lit("UTC"), day.cast("timestamp_ntz"))


def local_date_sql(utc_col: str, time_zone: str) -> str:
    """Return a SQL expression that converts the UTC timestamp in ``utc_col`` to the local date in ``time_zone``."""
    local_time_sql = (
        utc_col
        if time_zone == "UTC"
        else f"convert_timezone('UTC', '{time_zone}', {utc_col})"
    )
    return f"CAST({local_time_sql} AS DATE)"


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return F.floor((end - start).cast("decimal(19,6)")).cast("bigint")
