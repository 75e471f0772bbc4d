"""Planning and judging campaigns: slot ratings, exposure frequency, and the slots that reach most boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rangejoin import bounded_slots
from ..operators.viewed_time import viewed_time
from ..session import stored
from .base import intervals_at, tables
from .schedule import _WATCHES, ad_slots, interval_slot_watches
from .sql import CLASSIFIED_LINES_CTE, INTERVALS_CTE, with_ctes

PROGRAMME_RATINGS_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    _WATCHES,
    """viewed AS (
  SELECT v.row, i.channel_number,
    least((i.start_ms + i.duration_ms) * 1000, v.end_timestamp) - greatest(i.start_ms * 1000, v.start_timestamp) AS us
  FROM valid v JOIN intervals i
    ON i.start_ms * 1000 < v.end_timestamp AND (i.start_ms + i.duration_ms) * 1000 > v.start_timestamp
)""",
    body="""SELECT v.row, v.channel_number, v.title, v.type,
  coalesce(sum(o.us) FILTER (WHERE o.channel_number = v.channel_number), 0)::BIGINT AS viewing_us,
  coalesce(sum(o.us) FILTER (WHERE o.channel_number = v.channel_number), 0)::DOUBLE
    / any_value(v.end_timestamp - v.start_timestamp) AS avg_audience,
  CASE WHEN sum(o.us) > 0
    THEN coalesce(sum(o.us) FILTER (WHERE o.channel_number = v.channel_number), 0)::DOUBLE / sum(o.us) END AS share
FROM valid v LEFT JOIN viewed o ON v.row = o.row GROUP BY v.row, v.channel_number, v.title, v.type""",
)
AD_EXPOSURE_FREQUENCY_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    _WATCHES,
    """seen AS (
  SELECT DISTINCT v.title, v.channel_number, v.start_timestamp, v.end_timestamp, w.box_id
  FROM valid v JOIN watches w ON v.row = w.row WHERE v.type = 'ads'
)""",
    body="""SELECT title, exposures, count(*) AS boxes
FROM (SELECT title, box_id, count(*) AS exposures FROM seen GROUP BY title, box_id) GROUP BY title, exposures""",
)


def programme_ratings(intervals: DataFrame, slots: DataFrame) -> DataFrame:
    """(row, channel_number, title, type, viewing_us, avg_audience, share) for every slot with valid bounds.

    ``avg_audience`` is the mean number of boxes tuned to the slot's channel
    while it aired, ``share`` its part of all viewing in that time (NULL when
    nobody watched anything).
    """
    good = bounded_slots(slots)
    length = F.col("end_timestamp") - F.col("start_timestamp")
    every = F.col("every_us").cast("double")
    return good.join(viewed_time(intervals, good), "row").select(
        "row", "channel_number", "title", "type",
        F.col("own_us").alias("viewing_us"),
        (F.col("own_us") / length).alias("avg_audience"),
        F.when(every > 0, F.col("own_us") / every).alias("share"),
    )


def ad_exposure_frequency(intervals: DataFrame, slots: DataFrame) -> DataFrame:
    """(title, exposures, boxes): how many boxes saw exactly that many airings of an ad title.

    Slots sent twice are one airing, and so are several looks at one airing.
    """
    airings = bounded_slots(ad_slots(slots)).groupBy("title", "channel_number", "start_timestamp", "end_timestamp").agg(
        F.min("row").alias("row")
    )
    seen = interval_slot_watches(intervals, airings).distinct().join(airings.select("row", "title"), "row")
    per_box = seen.groupBy("title", "box_id").agg(F.count(F.lit(1)).alias("exposures"))
    return per_box.groupBy("title", "exposures").agg(F.count(F.lit(1)).alias("boxes"))


def media_plan(intervals: DataFrame, slots: DataFrame, picks: int = 10) -> DataFrame:
    """(pick, row, channel_number, title, new_boxes, reached): slots picked one by one for the most boxes not yet reached.

    Ties go to the smallest row; picking ends when no slot adds a box.  Each
    box's slots are gathered once, a set no larger than the schedule, so a pick
    is one pass that shuffles only counts per slot.
    """
    spark = intervals.sparkSession
    watched = stored(
        interval_slot_watches(intervals, slots).groupBy("box_id").agg(F.collect_set("row").alias("rows")).select("rows"), "watched-slots"
    )
    chosen: list[tuple[int, int, int, int]] = []
    reached = 0
    while len(chosen) < picks:
        taken = F.array(*[F.lit(row).cast("bigint") for _, row, _, _ in chosen]).cast("array<bigint>")
        left = watched.where(~F.arrays_overlap("rows", taken)).select(F.explode("rows").alias("row"))
        best = left.groupBy("row").agg(F.count(F.lit(1)).alias("boxes")).orderBy(F.desc("boxes"), "row").first()
        if best is None:
            break
        reached += best.boxes
        chosen.append((len(chosen) + 1, best.row, best.boxes, reached))
    plan = spark.createDataFrame(chosen, "pick int, row long, new_boxes long, reached long")
    return plan.join(slots, "row").select("pick", "row", "channel_number", "title", "new_boxes", "reached")


def run_programme_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return programme_ratings(intervals_at(spark, folder), tables(spark, folder).slots())


def run_ad_exposure_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return ad_exposure_frequency(intervals_at(spark, folder), tables(spark, folder).slots())


def run_media_plan(spark: SparkSession, folder: str) -> DataFrame:
    return media_plan(intervals_at(spark, folder), tables(spark, folder).slots())
