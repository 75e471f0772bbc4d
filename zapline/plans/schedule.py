"""The broadcast schedule: ad load, tune-away during slots, slot audiences.

An exit is the moment a box left a channel (the next event of the box, in
microseconds).  It matches a slot of the same channel when it lies strictly
inside the slot; every slot type counts unless ``slot_type`` narrows it, and
overlapping slots each match.  Matching runs on (channel, time bucket) keys;
see ``operators.rangejoin``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import US_PER_DAY, US_PER_MS, utc_date, utc_hour
from ..operators.rangejoin import bounded_slots, points_in_slots, spans_over_slots, valid_slots
from ..operators.topk import top_k, top_k_per_group
from ..operators.viewing import channel_exits
from .base import intervals_at, tables
from .sql import CLASSIFIED_LINES_CTE, INTERVALS_CTE, with_ctes

# Slot types of a well-formed schedule.
SLOT_TYPES = ("show", "news", "movie", "series", "sport", "ads")
AD_TYPE = "ads"
US_PER_HOUR = 3_600_000_000

ADS_PER_CHANNEL_SQL = """
SELECT c.name, a.hits FROM (
  SELECT channel_number, count(channel_number) AS hits FROM day_part_slots WHERE type = 'ads' GROUP BY channel_number) a
JOIN channel_info c ON a.channel_number = c.number
"""
_MATCHES = """matches AS (
  SELECT x.source_file, x.line_no, x.box_id, x.exit_us, s.row, s.title, s.type, s.channel_number
  FROM exits x JOIN day_part_slots s
    ON s.channel_number = x.from_channel AND s.start_timestamp < x.exit_us AND x.exit_us < s.end_timestamp
)"""
EXITS_IN_SLOTS_SQL = with_ctes(
    CLASSIFIED_LINES_CTE, INTERVALS_CTE, _MATCHES, body="SELECT source_file, line_no, box_id, exit_us, row, title, type FROM matches"
)
WORST_ADS_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    _MATCHES,
    body="""SELECT row_number() OVER (ORDER BY number_left DESC, title ASC NULLS LAST)::INTEGER AS rank, title, number_left
FROM (SELECT title, count(*) AS number_left FROM matches GROUP BY title)
ORDER BY number_left DESC, title ASC NULLS LAST LIMIT 10""",
)
WORST_ADS_ONLY_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    _MATCHES,
    body="""SELECT row_number() OVER (ORDER BY number_left DESC, title ASC NULLS LAST)::INTEGER AS rank, title, number_left
FROM (SELECT title, count(*) AS number_left FROM matches WHERE type = 'ads' GROUP BY title)
ORDER BY number_left DESC, title ASC NULLS LAST LIMIT 10""",
)
EXITS_PER_SLOT_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    _MATCHES,
    body="""SELECT row, any_value(channel_number) AS channel_number, any_value(title) AS title, any_value(type) AS type,
  count(*) AS exits, count(DISTINCT box_id) AS boxes
FROM matches GROUP BY row""",
)
WORST_ADS_PER_CHANNEL_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    _MATCHES,
    body="""SELECT number, rank, title, number_left FROM (
  SELECT channel_number AS number, title, count(*) AS number_left,
    row_number() OVER (PARTITION BY channel_number ORDER BY count(*) DESC, title ASC NULLS LAST)::INTEGER AS rank
  FROM matches WHERE type = 'ads' AND channel_number IN (SELECT number FROM channel_info)
  GROUP BY channel_number, title)
WHERE rank <= 3""",
)
HOURLY_EXITS_BY_TYPE_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    _MATCHES,
    body="""SELECT type, ((exit_us % 86400000000 + 86400000000) % 86400000000 // 3600000000)::INTEGER AS hour,
  count(*) AS exits, count(DISTINCT box_id) AS boxes
FROM matches GROUP BY 1, 2""",
)
_WATCHES = """valid AS (
  SELECT * FROM day_part_slots
  WHERE start_timestamp IS NOT NULL AND end_timestamp IS NOT NULL AND end_timestamp > start_timestamp
),
watches AS (
  SELECT v.row, i.box_id FROM intervals i JOIN valid v
    ON v.channel_number = i.channel_number
   AND i.start_ms * 1000 < v.end_timestamp AND (i.start_ms + i.duration_ms) * 1000 > v.start_timestamp
)"""
SLOT_AUDIENCE_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    _WATCHES,
    body="""SELECT v.row, v.channel_number, v.title, v.type, count(DISTINCT w.box_id) AS viewers
FROM valid v LEFT JOIN watches w ON v.row = w.row
GROUP BY v.row, v.channel_number, v.title, v.type""",
)
TITLE_REACH_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    _WATCHES,
    body="""SELECT a.title, a.airings, coalesce(b.viewers, 0) AS viewers FROM
  (SELECT title, count(*) AS airings FROM valid GROUP BY title) a
  LEFT JOIN (SELECT v.title, count(DISTINCT w.box_id) AS viewers FROM watches w JOIN valid v ON v.row = w.row GROUP BY v.title) b
  ON a.title IS NOT DISTINCT FROM b.title""",
)
AD_BREAK_RETENTION_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    """ads AS (
  SELECT * FROM day_part_slots
  WHERE type = 'ads' AND start_timestamp IS NOT NULL AND end_timestamp IS NOT NULL
    AND end_timestamp > start_timestamp AND channel_number IS NOT NULL
),
at_start AS (
  SELECT DISTINCT a.row, i.box_id FROM ads a JOIN intervals i ON i.channel_number = a.channel_number
    AND i.start_ms * 1000 <= a.start_timestamp AND a.start_timestamp < (i.start_ms + i.duration_ms) * 1000
),
at_end AS (
  SELECT DISTINCT a.row, i.box_id FROM ads a JOIN intervals i ON i.channel_number = a.channel_number
    AND i.start_ms * 1000 <= a.end_timestamp - 1 AND a.end_timestamp - 1 < (i.start_ms + i.duration_ms) * 1000
),
per_slot AS (
  SELECT s.row, count(*) AS at_start, count(e.box_id) AS kept
  FROM at_start s LEFT JOIN at_end e ON s.row = e.row AND s.box_id = e.box_id GROUP BY s.row
)""",
    body="""SELECT a.title, count(*) AS airings, coalesce(sum(p.at_start), 0)::BIGINT AS tuned_at_start,
  coalesce(sum(p.kept), 0)::BIGINT AS still_tuned,
  CASE WHEN coalesce(sum(p.at_start), 0) > 0 THEN sum(p.kept) / sum(p.at_start) END AS retention
FROM ads a LEFT JOIN per_slot p ON a.row = p.row GROUP BY a.title""",
)
AD_LOAD_PER_CHANNEL_DAY_SQL = """
SELECT channel_number AS number,
  strftime(make_timestamp((start_timestamp // 86400000000) * 86400000000), '%Y-%m-%d') AS date,
  count(*) AS ad_slots,
  coalesce(sum(CASE WHEN end_timestamp - start_timestamp > 0 THEN end_timestamp - start_timestamp ELSE 0 END), 0)::BIGINT AS ad_us
FROM day_part_slots
WHERE type = 'ads' AND start_timestamp IS NOT NULL AND channel_number IN (SELECT number FROM channel_info)
GROUP BY 1, 2
"""
SCHEDULE_ANOMALIES_SQL = """
WITH r AS (
  SELECT s.*, c.number IS NULL AS unknown,
    row_number() OVER (PARTITION BY s.channel_number, s.start_timestamp, s.end_timestamp, s.title, s.type ORDER BY s.row) AS dup
  FROM day_part_slots s LEFT JOIN channel_info c ON s.channel_number = c.number
)
SELECT row, channel_number, 'missing_bounds' AS reason FROM r WHERE start_timestamp IS NULL OR end_timestamp IS NULL
UNION ALL SELECT row, channel_number, 'non_positive' FROM r WHERE end_timestamp <= start_timestamp
UNION ALL SELECT row, channel_number, 'unknown_channel' FROM r WHERE unknown
UNION ALL SELECT row, channel_number, 'missing_title' FROM r WHERE title IS NULL
UNION ALL SELECT row, channel_number, 'missing_type' FROM r WHERE type IS NULL
UNION ALL SELECT row, channel_number, 'odd_type' FROM r
  WHERE type IS NOT NULL AND type NOT IN ('show', 'news', 'movie', 'series', 'sport', 'ads')
UNION ALL SELECT row, channel_number, 'repeated' FROM r WHERE dup > 1
"""


def ad_slots(slots: DataFrame) -> DataFrame:
    """Slots whose type is exactly 'ads' (case and spaces count)."""
    return slots.where(F.col("type") == AD_TYPE)


def ads_per_channel(slots: DataFrame, channels: DataFrame) -> DataFrame:
    """(name, hits): ad slots per channel number, named; channels without ads are absent."""
    per = ad_slots(slots).groupBy("channel_number").agg(F.count("channel_number").alias("hits"))
    named = per.join(channels, per["channel_number"] == channels["number"])
    return named.select("name", "hits")


def exits_in_slots(exits: DataFrame, slots: DataFrame) -> DataFrame:
    """Each exit paired with every slot of its channel it falls strictly inside."""
    cols = slots.select("row", "channel_number", "start_timestamp", "end_timestamp", "title", "type")
    return points_in_slots(exits, cols, "exit_us", "from_channel")


def worst_titles(matches: DataFrame, k: int = 10, slot_type: str | None = None) -> DataFrame:
    """The ``k`` titles with most exits inside their slots: rank, title, number_left."""
    if slot_type is not None:
        matches = matches.where(F.col("type") == slot_type)
    counts = matches.groupBy("title").agg(F.count(F.lit(1)).alias("number_left"))
    ranked = top_k(counts, k, [F.col("number_left").desc(), F.col("title").asc_nulls_last()])
    return ranked.select("rank", "title", "number_left")


def exits_per_slot(matches: DataFrame) -> DataFrame:
    return matches.groupBy("row").agg(
        F.first("channel_number").alias("channel_number"),
        F.first("title").alias("title"),
        F.first("type").alias("type"),
        F.count(F.lit(1)).alias("exits"),
        F.count_distinct("box_id").alias("boxes"),
    )


def worst_ads_per_channel(matches: DataFrame, channels: DataFrame, k: int = 3) -> DataFrame:
    ads = matches.where(F.col("type") == AD_TYPE)
    known = ads.join(channels.select("number"), ads["channel_number"] == channels["number"], "left_semi")
    counts = known.groupBy(F.col("channel_number").alias("number"), "title").agg(F.count(F.lit(1)).alias("number_left"))
    ranked = top_k_per_group(counts, ["number"], k, [F.col("number_left").desc(), F.col("title").asc_nulls_last()])
    return ranked.select("number", "rank", "title", "number_left")


def hourly_exits_by_type(matches: DataFrame) -> DataFrame:
    hour = utc_hour(F.col("exit_us"), US_PER_HOUR)
    return matches.groupBy("type", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("exits"), F.count_distinct("box_id").alias("boxes")
    )


def overlapping_slots(intervals: DataFrame, slots: DataFrame) -> DataFrame:
    """Every viewing interval's ``box_id`` with each slot of its channel that it overlaps."""
    spans = intervals.where(F.col("channel_number").isNotNull()).select(
        "box_id",
        F.col("channel_number").alias("_ch"),
        F.try_multiply(F.col("start_ms"), F.lit(US_PER_MS)).alias("_s"),
        F.try_multiply(F.try_add(F.col("start_ms"), F.col("duration_ms")), F.lit(US_PER_MS)).alias("_e"),
    )
    return spans_over_slots(spans, slots, "_s", "_e", "_ch").drop("_ch", "_s", "_e")


def interval_slot_watches(intervals: DataFrame, slots: DataFrame) -> DataFrame:
    """(row, box_id) for every interval that overlaps a slot of its channel."""
    cols = slots.select("row", "channel_number", "start_timestamp", "end_timestamp")
    return overlapping_slots(intervals, cols).select("row", "box_id")


def slot_audience(intervals: DataFrame, slots: DataFrame) -> DataFrame:
    """(row, channel_number, title, type, viewers) for every slot with valid bounds."""
    viewers = interval_slot_watches(intervals, slots).groupBy("row").agg(F.count_distinct("box_id").alias("viewers"))
    good = bounded_slots(slots).select("row", "channel_number", "title", "type")
    joined = good.join(viewers, "row", "left")
    return joined.select("row", "channel_number", "title", "type", F.coalesce("viewers", F.lit(0)).alias("viewers"))


def title_reach(intervals: DataFrame, slots: DataFrame) -> DataFrame:
    """(title, airings, viewers): distinct boxes that watched any airing of a title."""
    good = bounded_slots(slots)
    watches = interval_slot_watches(intervals, slots).join(good.select("row", "title"), "row")
    viewers = watches.groupBy("title").agg(F.count_distinct("box_id").alias("viewers"))
    airings = good.groupBy("title").agg(F.count(F.lit(1)).alias("airings"))
    joined = airings.join(viewers, airings["title"].eqNullSafe(viewers["title"]), "left")
    return joined.select(airings["title"], "airings", F.coalesce(viewers["viewers"], F.lit(0)).alias("viewers"))


def ad_break_retention(intervals: DataFrame, slots: DataFrame) -> DataFrame:
    """(title, airings, tuned_at_start, still_tuned, retention) per ad title.

    For every ad slot with valid bounds: the boxes tuned to its channel at its
    first microsecond, and how many of them are still tuned at its last
    microsecond.  Counts are summed over the title's airings; retention is
    still_tuned / tuned_at_start (NULL when nobody was tuned in).
    """
    ads = valid_slots(ad_slots(slots))
    # A box is tuned in at a microsecond t when one of its intervals overlaps the span [t, t + 1).
    first, last = F.col("start_timestamp"), F.col("end_timestamp") - 1
    instants = ads.select(
        "row", "channel_number", F.explode(F.array(F.struct(first.alias("at"), F.lit(False).alias("last")),
                                                   F.struct(last.alias("at"), F.lit(True).alias("last")))).alias("i")
    ).select("row", "channel_number", "i.last", F.col("i.at").alias("start_timestamp"), (F.col("i.at") + 1).alias("end_timestamp"))
    tuned = overlapping_slots(intervals, instants).groupBy("row", "box_id").agg(
        F.bool_or(~F.col("last")).alias("at_start"), F.bool_or("last").alias("at_end")
    )
    per_slot = tuned.where("at_start").groupBy("row").agg(
        F.count(F.lit(1)).alias("at_start"), F.count_if("at_end").alias("kept")
    )
    joined = ads.select("row", "title").join(per_slot, "row", "left")
    per_title = joined.groupBy("title").agg(
        F.count(F.lit(1)).alias("airings"),
        F.coalesce(F.sum("at_start"), F.lit(0)).cast("bigint").alias("tuned_at_start"),
        F.coalesce(F.sum("kept"), F.lit(0)).cast("bigint").alias("still_tuned"),
    )
    ratio = F.when(F.col("tuned_at_start") > 0, F.col("still_tuned") / F.col("tuned_at_start"))
    return per_title.withColumn("retention", ratio)


def ad_load_per_channel_day(slots: DataFrame, channels: DataFrame) -> DataFrame:
    ads = ad_slots(slots).where(F.col("start_timestamp").isNotNull())
    known = ads.join(channels.select("number"), ads["channel_number"] == channels["number"], "left_semi")
    length = F.col("end_timestamp") - F.col("start_timestamp")
    return known.groupBy(F.col("channel_number").alias("number"), utc_date(F.col("start_timestamp"), US_PER_DAY).alias("date")).agg(
        F.count(F.lit(1)).alias("ad_slots"),
        F.coalesce(F.sum(F.when(length > 0, length).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias("ad_us"),
    )


def schedule_anomalies(slots: DataFrame, channels: DataFrame) -> DataFrame:
    """(row, channel_number, reason) for each problem a slot has.

    Repeats are found by grouping on the five slot fields (NULLs equal) and
    keeping the smallest row of each group; the rest are flagged.
    """
    start, end, ch = F.col("start_timestamp"), F.col("end_timestamp"), F.col("channel_number")
    first_rows = slots.groupBy("channel_number", "start_timestamp", "end_timestamp", "title", "type").agg(
        F.min("row").alias("_first")
    )
    keyed = slots.join(
        first_rows,
        [slots[c].eqNullSafe(first_rows[c]) for c in ("channel_number", "start_timestamp", "end_timestamp", "title", "type")],
    ).select(slots["*"], "_first")
    known = channels.select(F.col("number").alias("_known")).where(F.col("_known").isNotNull())
    flagged = keyed.join(known, keyed["channel_number"] == known["_known"], "left")
    reasons = F.array(
        F.when(start.isNull() | end.isNull(), F.lit("missing_bounds")),
        F.when(end <= start, F.lit("non_positive")),
        F.when(F.col("_known").isNull(), F.lit("unknown_channel")),
        F.when(F.col("title").isNull(), F.lit("missing_title")),
        F.when(F.col("type").isNull(), F.lit("missing_type")),
        F.when(F.col("type").isNotNull() & ~F.col("type").isin(*SLOT_TYPES), F.lit("odd_type")),
        F.when(F.col("row") > F.col("_first"), F.lit("repeated")),
    )
    exploded = flagged.select("row", ch, F.explode(reasons).alias("reason"))
    return exploded.where(F.col("reason").isNotNull())


def matches_at(spark: SparkSession, folder: str) -> DataFrame:
    return exits_in_slots(channel_exits(intervals_at(spark, folder)), tables(spark, folder).slots())


def run_ads_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return ads_per_channel(t.slots(), t.channels())


def run_exits_in_slots(spark: SparkSession, folder: str) -> DataFrame:
    return matches_at(spark, folder).select("source_file", "line_no", "box_id", "exit_us", "row", "title", "type")


def run_worst_ads(spark: SparkSession, folder: str) -> DataFrame:
    return worst_titles(matches_at(spark, folder))


def run_worst_ads_only(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    matches = exits_in_slots(channel_exits(intervals_at(spark, folder)), ad_slots(t.slots()))
    return worst_titles(matches)


def run_exits_per_slot(spark: SparkSession, folder: str) -> DataFrame:
    return exits_per_slot(matches_at(spark, folder))


def run_worst_ads_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    return worst_ads_per_channel(matches_at(spark, folder), tables(spark, folder).channels())


def run_hourly_exits_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_exits_by_type(matches_at(spark, folder))


def run_slot_audience(spark: SparkSession, folder: str) -> DataFrame:
    return slot_audience(intervals_at(spark, folder), tables(spark, folder).slots())


def run_title_reach(spark: SparkSession, folder: str) -> DataFrame:
    return title_reach(intervals_at(spark, folder), tables(spark, folder).slots())


def run_ad_break_retention(spark: SparkSession, folder: str) -> DataFrame:
    return ad_break_retention(intervals_at(spark, folder), tables(spark, folder).slots())


def run_ad_load_per_channel_day(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return ad_load_per_channel_day(t.slots(), t.channels())


def run_schedule_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return schedule_anomalies(t.slots(), t.channels())
