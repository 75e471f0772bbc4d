"""Viewing time: per channel, category, segment, box and hour, and its distribution.

"Average duration" is total viewing time divided by the number of distinct
boxes that viewed, in integer arithmetic -- time per viewer, not the mean
interval length.  Aggregation happens before names are joined, and per
(date, channel, box) before the fan-out to categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefmt import utc_hour
from ..operators.quantiles import exact_quantiles
from ..operators.sweep import minute_counts
from .base import channel_category_bridge, family_groups, intervals_at, tables
from .sql import CLASSIFIED_LINES_CTE, INTERVALS_CTE, with_ctes

# Default period of the minute audience: 2024-03-04 00:00 to 2024-04-01 00:00 UTC.
MINUTE_PERIOD_MS = (1_709_510_400_000, 1_711_929_600_000)

AVG_DURATION_BY_CHANNEL_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    body="""SELECT c.name, a.date, a.avg FROM (
  SELECT date, channel_number, (sum(duration_ms) // count(DISTINCT box_id))::BIGINT AS avg
  FROM intervals WHERE channel_number IS NOT NULL GROUP BY date, channel_number) a
JOIN channel_info c ON a.channel_number = c.number""",
)
AVG_DURATION_BY_CATEGORY_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    body="""SELECT b.category, i.date, (sum(i.duration_ms) // count(DISTINCT i.box_id))::BIGINT AS avg
FROM intervals i JOIN bridge b ON i.channel_number = b.number
GROUP BY b.category, i.date""",
)
VIEWING_TIME_PER_BOX_DAY_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    body="""SELECT box_id, date, sum(duration_ms)::BIGINT AS viewing_ms, count(*) AS intervals,
  count(DISTINCT channel) AS channels
FROM intervals GROUP BY box_id, date""",
)
AVG_DURATION_BY_FAMILY_GROUP_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    body="""SELECT g.family_group, i.date, sum(i.duration_ms)::BIGINT AS total_ms, count(DISTINCT i.box_id) AS boxes,
  (sum(i.duration_ms) // count(DISTINCT i.box_id))::BIGINT AS avg
FROM intervals i JOIN (
  SELECT try_cast(row_key AS BIGINT) AS number, arg_max(value, version) AS family_group
  FROM subscriber_cells WHERE family = 'info' AND qualifier = 'family_group' GROUP BY row_key) g
  ON i.box_id = g.number
GROUP BY g.family_group, i.date""",
)
PEAK_HOUR_PER_CHANNEL_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    body="""SELECT number, hour, viewing_ms FROM (
  SELECT number, hour, viewing_ms, row_number() OVER (PARTITION BY number ORDER BY viewing_ms DESC, hour) AS r
  FROM (
    SELECT i.channel_number AS number, (((start_ms % 86400000) + 86400000) % 86400000 // 3600000)::INTEGER AS hour,
      sum(duration_ms)::BIGINT AS viewing_ms
    FROM intervals i WHERE i.channel_number IN (SELECT number FROM channel_info)
    GROUP BY 1, 2))
WHERE r = 1""",
)
DURATION_QUANTILES_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    body="""SELECT number, n, max(duration_ms) FILTER (WHERE pos = ceil(0.5 * n)) AS p50_ms,
  max(duration_ms) FILTER (WHERE pos = ceil(0.9 * n)) AS p90_ms, max(duration_ms) AS max_ms
FROM (
  SELECT channel_number AS number, duration_ms,
    row_number() OVER (PARTITION BY channel_number ORDER BY duration_ms) AS pos,
    count(*) OVER (PARTITION BY channel_number) AS n
  FROM intervals WHERE channel_number IN (SELECT number FROM channel_info))
GROUP BY number, n""",
)
MINUTE_AUDIENCE_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    body="""SELECT channel_number AS number, m AS minute_ms, count(DISTINCT box_id) AS viewers
FROM (
  SELECT channel_number, box_id,
    unnest(generate_series(
      (greatest(start_ms, 1709510400000) + 59999) // 60000 * 60000,
      least(start_ms + duration_ms, 1711929600000) - 1, 60000)) AS m
  FROM intervals
  WHERE channel_number IN (SELECT number FROM channel_info) AND duration_ms > 0
    AND start_ms < 1711929600000 AND start_ms + duration_ms > 1709510400000)
GROUP BY 1, 2""",
)


def _known(intervals: DataFrame, channels: DataFrame) -> DataFrame:
    known = channels.select("number").where(F.col("number").isNotNull())
    return intervals.join(known, intervals["channel_number"] == known["number"], "left_semi")


def avg_duration_by_channel(intervals: DataFrame, channels: DataFrame) -> DataFrame:
    """(name, date, avg) per known channel number and start date."""
    per = intervals.where(F.col("channel_number").isNotNull()).groupBy("date", "channel_number").agg(
        F.sum("duration_ms").alias("total_ms"), F.count_distinct("box_id").alias("boxes")
    )
    named = per.join(channels, per["channel_number"] == channels["number"])
    return named.select("number", "name", "date", F.expr("total_ms div boxes").alias("avg"))


def avg_duration_by_category(intervals: DataFrame, channels: DataFrame) -> DataFrame:
    """(category, date, avg): a repeated token counts the duration twice and the box once."""
    per_box = intervals.where(F.col("channel_number").isNotNull()).groupBy("date", "channel_number", "box_id").agg(
        F.sum("duration_ms").alias("ms")
    )
    bridge = channel_category_bridge(channels)
    fanned = per_box.join(bridge, per_box["channel_number"] == bridge["number"])
    per = fanned.groupBy("category", "date").agg(F.sum("ms").alias("total_ms"), F.count_distinct("box_id").alias("boxes"))
    return per.select("category", "date", F.expr("total_ms div boxes").alias("avg"))


def viewing_time_per_box_day(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy("box_id", "date").agg(
        F.sum("duration_ms").cast("bigint").alias("viewing_ms"),
        F.count(F.lit(1)).alias("intervals"),
        F.count_distinct("channel").alias("channels"),
    )


def avg_duration_by_family_group(intervals: DataFrame, cells: DataFrame) -> DataFrame:
    per_box = intervals.groupBy("box_id", "date").agg(F.sum("duration_ms").alias("ms"))
    groups = family_groups(cells)
    joined = per_box.join(groups, per_box["box_id"] == groups["number"])
    per = joined.groupBy("family_group", "date").agg(
        F.sum("ms").cast("bigint").alias("total_ms"), F.count_distinct("box_id").alias("boxes")
    )
    return per.select("family_group", "date", "total_ms", "boxes", F.expr("total_ms div boxes").alias("avg"))


def peak_hour_per_channel(intervals: DataFrame, channels: DataFrame) -> DataFrame:
    """Per known channel, the UTC hour of day with most viewing time (smallest hour on ties)."""
    hourly = _known(intervals, channels).groupBy(
        F.col("channel_number").alias("number"), utc_hour(F.col("start_ms")).alias("hour")
    ).agg(F.sum("duration_ms").cast("bigint").alias("viewing_ms"))
    w = Window.partitionBy("number").orderBy(F.col("viewing_ms").desc(), F.col("hour").asc())
    return hourly.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def duration_quantiles(intervals: DataFrame, channels: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of interval length per known channel."""
    known = _known(intervals, channels).select(F.col("channel_number").alias("number"), "duration_ms")
    return exact_quantiles(known, "number", "duration_ms", "n", {"p50_ms": "0.5", "p90_ms": "0.9"}, "max_ms")


def approx_duration_quantiles(intervals: DataFrame, channels: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile from mergeable quantile summaries."""
    known = _known(intervals, channels)
    q = F.percentile_approx("duration_ms", [0.5, 0.9], accuracy)
    per = known.groupBy(F.col("channel_number").alias("number")).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select("number", "n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"))


def minute_audience(
    intervals: DataFrame, channels: DataFrame, from_ms: int = MINUTE_PERIOD_MS[0], to_ms: int = MINUTE_PERIOD_MS[1]
) -> DataFrame:
    """Boxes tuned to each known channel at every whole UTC minute of [from_ms, to_ms)."""
    counts = minute_counts(_known(intervals, channels), from_ms, to_ms)
    return counts.select(F.col("channel_number").alias("number"), "minute_ms", "viewers")


def run_avg_duration_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return avg_duration_by_channel(intervals_at(spark, folder), tables(spark, folder).channels()).drop("number")


def run_avg_duration_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return avg_duration_by_category(intervals_at(spark, folder), tables(spark, folder).channels())


def run_viewing_time_per_box_day(spark: SparkSession, folder: str) -> DataFrame:
    return viewing_time_per_box_day(intervals_at(spark, folder))


def run_avg_duration_by_family_group(spark: SparkSession, folder: str) -> DataFrame:
    return avg_duration_by_family_group(intervals_at(spark, folder), tables(spark, folder).cells())


def run_peak_hour_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    return peak_hour_per_channel(intervals_at(spark, folder), tables(spark, folder).channels())


def run_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return duration_quantiles(intervals_at(spark, folder), tables(spark, folder).channels())


def run_approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_duration_quantiles(intervals_at(spark, folder), tables(spark, folder).channels())


def run_minute_audience(spark: SparkSession, folder: str) -> DataFrame:
    return minute_audience(intervals_at(spark, folder), tables(spark, folder).channels())
