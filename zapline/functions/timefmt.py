"""Epoch arithmetic that never depends on the session time zone.

Event times are epoch milliseconds and schedule times epoch microseconds.
Dates and hours are computed with integer arithmetic on UTC, so a report
gives the same text whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
US_PER_MS = 1_000
US_PER_DAY = MS_PER_DAY * US_PER_MS
# Days since 1970-01-01 of 0001-01-01 and 9999-12-31; a broken clock can send times beyond both.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def floor_div(value: Column, width: int | Column) -> Column:
    """Floor division of a bigint by a positive width, exact for every bigint."""
    below = F.when((value < 0) & (F.pmod(value, F.lit(width)) != 0), F.lit(1)).otherwise(F.lit(0))
    return (F.call_function("div", value, F.lit(width)) - below).cast("bigint")


def floor_to(value: Column, width: int) -> Column:
    """The multiple of ``width`` at or below ``value``."""
    return F.try_subtract(value, F.pmod(value, F.lit(width)))


def utc_date(epoch: Column, per_day: int = MS_PER_DAY) -> Column:
    """UTC calendar date of an epoch count as ``yyyy-MM-dd`` text.

    Times before the year 1 count to its first day, times after 9999 to its last.
    """
    days = F.least(F.greatest(floor_div(epoch, per_day), F.lit(FIRST_DAY)), F.lit(LAST_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_hour(epoch: Column, per_hour: int = MS_PER_HOUR) -> Column:
    """UTC hour of day (0 to 23) of an epoch count."""
    return (F.pmod(epoch, F.lit(per_hour * 24)) / F.lit(per_hour)).cast("int")


def epoch_ms_to_iso(epoch_ms: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, with a literal ``T`` and ``Z``."""
    of_day = F.pmod(epoch_ms, F.lit(MS_PER_DAY))
    return F.format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        utc_date(epoch_ms),
        (of_day / MS_PER_HOUR).cast("int"),
        (F.pmod(of_day, F.lit(MS_PER_HOUR)) / MS_PER_MINUTE).cast("int"),
        (F.pmod(of_day, F.lit(MS_PER_MINUTE)) / 1000).cast("int"),
        F.pmod(of_day, F.lit(1000)).cast("int"),
    )
