"""Stretches in which a channel lost most of its usual audience, as when its signal fails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefmt import MS_PER_DAY, MS_PER_MINUTE
from .base import intervals_at, tables
from .duration import MINUTE_AUDIENCE_SQL, MINUTE_PERIOD_MS, minute_audience

CHANNEL_OUTAGES_SQL = f"""WITH audience AS ({MINUTE_AUDIENCE_SQL}),
days AS (SELECT unnest(range(1709510400000, 1711929600000, 86400000)) AS day),
grid AS (
  SELECT u.number, u.of_day, day + u.of_day AS minute_ms, coalesce(a.viewers, 0) AS viewers
  FROM (SELECT DISTINCT number, minute_ms % 86400000 AS of_day FROM audience) u CROSS JOIN days
  LEFT JOIN audience a ON a.number = u.number AND a.minute_ms = day + u.of_day
),
usual AS (SELECT number, of_day, median(viewers) AS norm FROM grid GROUP BY number, of_day),
low AS (
  SELECT number, minute_ms, norm - viewers AS lost,
    minute_ms - 60000 * row_number() OVER (PARTITION BY number ORDER BY minute_ms) AS run
  FROM grid JOIN usual USING (number, of_day) WHERE norm >= 10 AND viewers * 2 < norm
)
SELECT number, min(minute_ms) AS from_ms, count(*) AS minutes, sum(lost)::DOUBLE AS lost
FROM low GROUP BY number, run HAVING count(*) >= 10"""


def _median_with_zeros(values: Column, size: int) -> Column:
    """The median of ``size`` numbers of which ``values`` are those above 0."""
    ordered, zeros = F.sort_array(values), F.lit(size) - F.size(values)

    def at(place: int) -> Column:
        return F.coalesce(F.when(zeros <= place, F.get(ordered, F.lit(place) - zeros)), F.lit(0))

    return (at((size - 1) // 2) + at(size // 2)) / 2


def channel_outages(
    audience: DataFrame,
    from_ms: int = MINUTE_PERIOD_MS[0],
    to_ms: int = MINUTE_PERIOD_MS[1],
    least_norm: float = 10,
    low_share: float = 0.5,
    least_minutes: int = 10,
) -> DataFrame:
    """(number, from_ms, minutes, lost) per outage in a period of whole days.

    ``audience`` has the viewers per channel and minute, without rows for minutes
    that nobody watched.  A channel's norm is the median over all days at the same
    minute of day.  A minute is low when the norm is at least ``least_norm`` and the
    audience under ``low_share`` of it; ``least_minutes`` low minutes in a row are an
    outage, and ``lost`` adds up what they lack.

    Each channel's minute of day is one row with a value per day, so the norm, and
    the minutes without any viewers, need no second pass over the audience.
    """
    days = (to_ms - from_ms) // MS_PER_DAY
    of_day = F.pmod(F.col("minute_ms") - from_ms, F.lit(MS_PER_DAY)).alias("of_day")
    by_minute = audience.groupBy("number", of_day).agg(F.collect_list(F.struct("minute_ms", "viewers")).alias("seen"))
    usual = by_minute.withColumn("norm", _median_with_zeros(F.col("seen.viewers"), days)).where(F.col("norm") >= least_norm)
    every_day = usual.select(
        "number",
        "norm",
        F.map_from_entries("seen").alias("viewers"),
        F.explode(F.sequence(F.lit(from_ms) + F.col("of_day"), F.lit(to_ms - 1), F.lit(MS_PER_DAY))).alias("minute_ms"),
    )
    minutes = every_day.withColumn("viewers", F.coalesce(F.try_element_at("viewers", F.col("minute_ms")), F.lit(0)))
    low = minutes.where(F.col("viewers") < F.col("norm") * low_share)
    # In an unbroken run, time and position grow alike.
    place = F.row_number().over(Window.partitionBy("number").orderBy("minute_ms"))
    runs = low.withColumn("run", F.col("minute_ms") - place * MS_PER_MINUTE).groupBy("number", "run")
    found = runs.agg(
        F.min("minute_ms").alias("from_ms"), F.count(F.lit(1)).alias("minutes"), F.sum(F.col("norm") - F.col("viewers")).alias("lost")
    )
    return found.where(F.col("minutes") >= least_minutes).drop("run")


def run_channel_outages(spark: SparkSession, folder: str) -> DataFrame:
    return channel_outages(minute_audience(intervals_at(spark, folder), tables(spark, folder).channels()))
