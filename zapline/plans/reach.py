"""Reach: how many distinct boxes tuned a channel, category or segment.

Distinct counts ignore repeated lines, so these reports read the accepted
events without the line-level deduplication shuffle.  Counts are exact
(``count_distinct``); Spark first removes (key, box) duplicates in a
partial aggregation, so a hot channel is spread over the (channel, box)
exchange rather than landing in one task.  Distinct counts do not add up
across channels or days, so each report counts from the (key, box) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import utc_date, utc_hour
from ..operators.coview import shared_boxes
from ..operators.topk import top_k, top_k_per_group
from ..operators.viewing import tune_events
from .base import channel_category_bridge, client_types, events_at, family_groups, known_tunes, tables
from .sql import CLASSIFIED_LINES_CTE, INTERVALS_CTE, with_ctes

# Relative standard deviation asked of the HyperLogLog++ sketches (2^16
# registers).  Reports promise estimates within 3 % of the exact count, about
# six standard deviations.
APPROX_RSD = 0.005


_SEGMENT = """segment AS (
  SELECT try_cast(row_key AS BIGINT) AS number, arg_max(value, version) AS {q}
  FROM subscriber_cells WHERE family = 'info' AND qualifier = '{q}' GROUP BY row_key
)"""
_REACH = """reach AS (
  SELECT c.number, c.name, r.viewers FROM (
    SELECT channel_number, count(DISTINCT box_id) AS viewers FROM tunes
    WHERE channel_number IS NOT NULL GROUP BY channel_number) r
  JOIN channel_info c ON r.channel_number = c.number
)"""
_CATEGORY_REACH = """category_reach AS (
  SELECT b.category, count(DISTINCT t.box_id) AS viewers
  FROM tunes t JOIN bridge b ON t.channel_number = b.number
  GROUP BY b.category
)"""
AUDIENCE_PER_FAMILY_GROUP_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    _SEGMENT.format(q="family_group"),
    body="""SELECT s.family_group, count(DISTINCT t.box_id) AS audience_quant
FROM tunes t JOIN segment s ON t.box_id = s.number GROUP BY s.family_group""",
)
AUDIENCE_PER_CLIENT_TYPE_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    _SEGMENT.format(q="client_type"),
    body="""SELECT s.client_type, count(DISTINCT t.box_id) AS audience_quant
FROM tunes t JOIN segment s ON t.box_id = s.number GROUP BY s.client_type""",
)
CHANNEL_REACH_SQL = with_ctes(CLASSIFIED_LINES_CTE, _REACH, body="SELECT number, name, viewers FROM reach")
TOP_CHANNELS_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    _REACH,
    body="""SELECT row_number() OVER (ORDER BY viewers DESC, name ASC NULLS LAST, number)::INTEGER AS rank, name, viewers
FROM reach ORDER BY viewers DESC, name ASC NULLS LAST, number LIMIT 10""",
)
CATEGORY_REACH_SQL = with_ctes(
    CLASSIFIED_LINES_CTE, INTERVALS_CTE, _CATEGORY_REACH, body="SELECT category, viewers FROM category_reach"
)
TOP_CATEGORIES_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    _CATEGORY_REACH,
    body="""SELECT row_number() OVER (ORDER BY viewers DESC, category ASC NULLS LAST)::INTEGER AS rank, category AS cat, viewers
FROM category_reach ORDER BY viewers DESC, category ASC NULLS LAST LIMIT 10""",
)
_DAILY = """daily AS (
  SELECT t.channel_number AS number,
    strftime(make_timestamp((t."timestamp" // 86400000) * 86400000000), '%Y-%m-%d') AS date,
    count(DISTINCT t.box_id) AS viewers
  FROM tunes t WHERE t.channel_number IN (SELECT number FROM channel_info)
  GROUP BY 1, 2
)"""
DAILY_CHANNEL_REACH_SQL = with_ctes(CLASSIFIED_LINES_CTE, _DAILY, body="SELECT number, date, viewers FROM daily")
TOP_CHANNELS_PER_DAY_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    _DAILY,
    body="""SELECT date, rank, number, name, viewers FROM (
  SELECT d.date, d.number, c.name, d.viewers,
    row_number() OVER (PARTITION BY d.date ORDER BY d.viewers DESC, c.name ASC NULLS LAST, d.number)::INTEGER AS rank
  FROM daily d JOIN channel_info c ON d.number = c.number)
WHERE rank <= 10""",
)
DAILY_ACTIVE_BOXES_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    body="""SELECT strftime(make_timestamp(("timestamp" // 86400000) * 86400000000), '%Y-%m-%d') AS date,
  count(DISTINCT box_id) AS boxes, count(*) AS tune_events
FROM tunes GROUP BY 1""",
)
CHANNEL_REACH_BY_HOUR_OF_DAY_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    body="""SELECT channel_number AS number, ((("timestamp" % 86400000) + 86400000) % 86400000 // 3600000)::INTEGER AS hour,
  count(DISTINCT box_id) AS viewers, count(*) AS tune_events
FROM tunes WHERE channel_number IN (SELECT number FROM channel_info)
GROUP BY 1, 2""",
)
_FG_REACH = """fg_reach AS (
  SELECT s.family_group, t.channel_number AS number, count(DISTINCT t.box_id) AS viewers
  FROM tunes t JOIN segment s ON t.box_id = s.number
  WHERE t.channel_number IN (SELECT number FROM channel_info)
  GROUP BY 1, 2
)"""
REACH_BY_FAMILY_GROUP_AND_CHANNEL_SQL = with_ctes(
    CLASSIFIED_LINES_CTE, _SEGMENT.format(q="family_group"), _FG_REACH, body="SELECT * FROM fg_reach"
)
TOP_CHANNELS_PER_FAMILY_GROUP_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    _SEGMENT.format(q="family_group"),
    _FG_REACH,
    body="""SELECT family_group, rank, number, name, viewers FROM (
  SELECT f.family_group, f.number, c.name, f.viewers,
    row_number() OVER (PARTITION BY f.family_group ORDER BY f.viewers DESC, c.name ASC NULLS LAST, f.number)::INTEGER AS rank
  FROM fg_reach f JOIN channel_info c ON f.number = c.number)
WHERE rank <= 10""",
)
AUDIENCE_DUPLICATION_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    body="""SELECT a.number AS channel_a, b.number AS channel_b, count(DISTINCT a.box_id) AS shared
FROM (SELECT DISTINCT box_id, channel_number AS number FROM tunes WHERE channel_number IN (SELECT number FROM channel_info)) a
JOIN (SELECT DISTINCT box_id, channel_number AS number FROM tunes WHERE channel_number IN (SELECT number FROM channel_info)) b
  ON a.box_id = b.box_id AND a.number < b.number
GROUP BY 1, 2""",
)


def _channel_order():
    return [F.col("viewers").desc(), F.col("name").asc_nulls_last(), F.col("number").asc()]


def audience_per_segment(events: DataFrame, segments: DataFrame, segment: str) -> DataFrame:
    """(segment, audience_quant): distinct tuning boxes per subscriber segment value."""
    tuning = tune_events(events).select("box_id").distinct()
    joined = tuning.join(segments, tuning["box_id"] == segments["number"])
    return joined.groupBy(segment).agg(F.count_distinct("box_id").alias("audience_quant"))


def audience_per_family_group(events: DataFrame, cells: DataFrame) -> DataFrame:
    return audience_per_segment(events, family_groups(cells), "family_group")


def audience_per_client_type(events: DataFrame, cells: DataFrame) -> DataFrame:
    return audience_per_segment(events, client_types(cells), "client_type")


def channel_reach(events: DataFrame, channels: DataFrame) -> DataFrame:
    """(number, name, viewers) for every known channel with a tune event."""
    tunes = tune_events(events).where(F.col("channel_number").isNotNull())
    reach = tunes.groupBy("channel_number").agg(F.count_distinct("box_id").alias("viewers"))
    named = reach.join(channels, reach["channel_number"] == channels["number"])
    return named.select("number", "name", "viewers")


def top_channels(events: DataFrame, channels: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` channels with most distinct tuning boxes: rank, name, viewers."""
    ranked = top_k(channel_reach(events, channels), k, _channel_order())
    return ranked.select("rank", "name", "viewers")


def category_reach(events: DataFrame, channels: DataFrame) -> DataFrame:
    """(category, viewers): distinct boxes over all channels carrying the category.

    (channel, box) pairs are deduplicated before the fan-out to categories, so a
    box counts once per category however often it tuned its channels.
    """
    pairs = known_tunes(events, channels).select("number", "box_id").distinct()
    bridge = channel_category_bridge(channels)
    fanned = pairs.join(bridge, "number")
    return fanned.groupBy("category").agg(F.count_distinct("box_id").alias("viewers"))


def top_categories(events: DataFrame, channels: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with most distinct tuning boxes: rank, cat, viewers."""
    order = [F.col("viewers").desc(), F.col("category").asc_nulls_last()]
    ranked = top_k(category_reach(events, channels), k, order)
    return ranked.select("rank", F.col("category").alias("cat"), "viewers")


def daily_channel_reach(events: DataFrame, channels: DataFrame) -> DataFrame:
    """(number, date, viewers) per known channel and UTC day of the tune event."""
    tunes = known_tunes(events, channels).withColumn("date", utc_date(F.col("timestamp")))
    return tunes.groupBy("number", "date").agg(F.count_distinct("box_id").alias("viewers"))


def top_channels_per_day(events: DataFrame, channels: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-reached known channels of each UTC day."""
    daily = daily_channel_reach(events, channels).join(channels.select("number", "name"), "number")
    ranked = top_k_per_group(daily, ["date"], k, _channel_order())
    return ranked.select("date", "rank", "number", "name", "viewers")


def channel_reach_by_hour_of_day(events: DataFrame, channels: DataFrame) -> DataFrame:
    """(number, hour, viewers, tune_events): daypart reach of each known channel.

    hour is the UTC hour of day (0 to 23) of the tune event; viewers counts the
    distinct boxes that tuned the channel in that hour on any day, and
    tune_events the tune events, one per landed line.
    """
    tunes = known_tunes(events, channels).select("number", "box_id", utc_hour(F.col("timestamp")).alias("hour"))
    return tunes.groupBy("number", "hour").agg(
        F.count_distinct("box_id").alias("viewers"), F.count(F.lit(1)).alias("tune_events")
    )


def daily_active_boxes(events: DataFrame) -> DataFrame:
    """(date, boxes, tune_events) per UTC day; events are one per landed line."""
    tunes = tune_events(events).withColumn("date", utc_date(F.col("timestamp")))
    return tunes.groupBy("date").agg(
        F.count_distinct("box_id").alias("boxes"), F.count(F.lit(1)).alias("tune_events")
    )


def reach_by_family_group_and_channel(events: DataFrame, channels: DataFrame, cells: DataFrame) -> DataFrame:
    """(family_group, number, viewers) over known channels and boxes with a family group."""
    pairs = known_tunes(events, channels).select("box_id", "number").distinct()
    groups = family_groups(cells).withColumnRenamed("number", "box_number")
    joined = pairs.join(groups, pairs["box_id"] == groups["box_number"])
    return joined.groupBy("family_group", "number").agg(F.count_distinct("box_id").alias("viewers"))


def top_channels_per_family_group(events: DataFrame, channels: DataFrame, cells: DataFrame, k: int = 10) -> DataFrame:
    reach = reach_by_family_group_and_channel(events, channels, cells)
    named = reach.join(channels.select("number", "name"), "number")
    ranked = top_k_per_group(named, ["family_group"], k, _channel_order())
    return ranked.select("family_group", "rank", "number", "name", "viewers")


def reach_by_client_type_and_category(events: DataFrame, channels: DataFrame, cells: DataFrame) -> DataFrame:
    """(client_type, category, viewers): distinct tuning boxes of each client type per channel category."""
    pairs = known_tunes(events, channels).select("number", "box_id").distinct()
    tastes = pairs.join(channel_category_bridge(channels), "number").select("box_id", "category").distinct()
    types = client_types(cells)
    joined = tastes.join(types, tastes["box_id"] == types["number"])
    return joined.groupBy("client_type", "category").agg(F.count(F.lit(1)).alias("viewers"))


def audience_duplication(events: DataFrame, channels: DataFrame) -> DataFrame:
    """(channel_a, channel_b, shared) for known channels a < b sharing a box."""
    pairs = known_tunes(events, channels).select("box_id", "number").distinct()
    return shared_boxes(pairs)


def approx_channel_reach(events: DataFrame, channels: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    tunes = tune_events(events).where(F.col("channel_number").isNotNull())
    est = tunes.groupBy("channel_number").agg(F.approx_count_distinct("box_id", rsd).cast("double").alias("viewers_est"))
    named = est.join(channels, est["channel_number"] == channels["number"])
    return named.select("number", "name", "viewers_est")


def approx_category_reach(events: DataFrame, channels: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Sketch per category over box ids; a sketch counts a box once however many channels it tuned."""
    fanned = known_tunes(events, channels).join(channel_category_bridge(channels), "number")
    return fanned.groupBy("category").agg(F.approx_count_distinct("box_id", rsd).cast("double").alias("viewers_est"))


def approx_daily_reach_by_segment(events: DataFrame, cells: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    tunes = tune_events(events).select("box_id", utc_date(F.col("timestamp")).alias("date"))
    groups = family_groups(cells)
    joined = tunes.join(groups, tunes["box_id"] == groups["number"])
    return joined.groupBy("family_group", "date").agg(
        F.approx_count_distinct("box_id", rsd).cast("double").alias("boxes_est")
    )


# Runners: (spark, folder) -> report.


def run_audience_per_family_group(spark: SparkSession, folder: str) -> DataFrame:
    return audience_per_family_group(events_at(spark, folder, dedupe=False), tables(spark, folder).cells())


def run_audience_per_client_type(spark: SparkSession, folder: str) -> DataFrame:
    return audience_per_client_type(events_at(spark, folder, dedupe=False), tables(spark, folder).cells())


def run_top_channels(spark: SparkSession, folder: str) -> DataFrame:
    return top_channels(events_at(spark, folder, dedupe=False), tables(spark, folder).channels())


def run_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return top_categories(events_at(spark, folder, dedupe=False), tables(spark, folder).channels())


def run_channel_reach(spark: SparkSession, folder: str) -> DataFrame:
    return channel_reach(events_at(spark, folder, dedupe=False), tables(spark, folder).channels())


def run_category_reach(spark: SparkSession, folder: str) -> DataFrame:
    return category_reach(events_at(spark, folder, dedupe=False), tables(spark, folder).channels())


def run_daily_channel_reach(spark: SparkSession, folder: str) -> DataFrame:
    return daily_channel_reach(events_at(spark, folder, dedupe=False), tables(spark, folder).channels())


def run_top_channels_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return top_channels_per_day(events_at(spark, folder, dedupe=False), tables(spark, folder).channels())


def run_daily_active_boxes(spark: SparkSession, folder: str) -> DataFrame:
    return daily_active_boxes(events_at(spark, folder, dedupe=True))


def run_channel_reach_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return channel_reach_by_hour_of_day(events_at(spark, folder, dedupe=True), tables(spark, folder).channels())


def run_reach_by_client_type_and_category(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reach_by_client_type_and_category(events_at(spark, folder, dedupe=False), t.channels(), t.cells())


def run_reach_by_family_group_and_channel(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reach_by_family_group_and_channel(events_at(spark, folder, dedupe=False), t.channels(), t.cells())


def run_top_channels_per_family_group(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return top_channels_per_family_group(events_at(spark, folder, dedupe=False), t.channels(), t.cells())


def run_audience_duplication(spark: SparkSession, folder: str) -> DataFrame:
    return audience_duplication(events_at(spark, folder, dedupe=False), tables(spark, folder).channels())


def run_approx_channel_reach(spark: SparkSession, folder: str) -> DataFrame:
    return approx_channel_reach(events_at(spark, folder, dedupe=False), tables(spark, folder).channels())


def run_approx_category_reach(spark: SparkSession, folder: str) -> DataFrame:
    return approx_category_reach(events_at(spark, folder, dedupe=False), tables(spark, folder).channels())


def run_approx_daily_reach_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_reach_by_segment(events_at(spark, folder, dedupe=False), tables(spark, folder).cells())
