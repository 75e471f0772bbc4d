"""Tables kept for later reports: the event archive, and viewing with the audience segments of its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefmt import utc_date
from ..session import scratch_dir
from .base import events_at, intervals_at, tables
from .sql import CLASSIFIED_LINES_CTE, INTERVALS_CTE, with_ctes

SEGMENTS = ("family_group", "client_type")

ARCHIVE_BOX_EVENTS_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    body="""SELECT box_id, "timestamp", power, channel,
  strftime(make_timestamp(("timestamp" // 86400000) * 86400000000), '%Y-%m-%d') AS date,
  min(received_at) AS first_received_at, count(DISTINCT (source_file, line_no)) AS copies
FROM events GROUP BY box_id, "timestamp", power, channel""",
)
VIEWING_WITH_PAST_SEGMENTS_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    "cells AS (SELECT DISTINCT row_key, qualifier, version, value FROM subscriber_cells WHERE family = 'info')",
    body="""SELECT i.source_file, i.line_no, i.box_id, i.channel_number, i.start_ms, i.duration_ms,
  g.value AS family_group, c.value AS client_type
FROM intervals i
ASOF LEFT JOIN (SELECT * FROM cells WHERE qualifier = 'family_group') g
  ON i.box_id::VARCHAR = g.row_key AND i.start_ms >= g.version
ASOF LEFT JOIN (SELECT * FROM cells WHERE qualifier = 'client_type') c
  ON i.box_id::VARCHAR = c.row_key AND i.start_ms >= c.version""",
)


def archive_box_events(events: DataFrame) -> DataFrame:
    """(box_id, timestamp, power, channel, date, first_received_at, copies): every event once, however often it was sent.

    ``events`` has one row per landed line.  A box that sends an event again
    makes a new line with the same box, time, power and channel; ``copies``
    counts these lines.
    """
    same_event = ["box_id", "timestamp", "power", "channel"]
    once = events.groupBy(*same_event).agg(
        F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("copies")
    )
    return once.select(*same_event, utc_date(F.col("timestamp")).alias("date"), "first_received_at", "copies")


def store_archive(archive: DataFrame, target: str) -> DataFrame:
    """Write the archive to the new folder ``target``, one subfolder per date, and return it as stored.

    Rows are first gathered by date into files of even size: quiet dates get
    one file each, and a busy date is split over several tasks.
    """
    archive.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date").parquet(target)
    return archive.sparkSession.read.schema(archive.schema).parquet(target).select(*archive.columns)


def segment_periods(cells: DataFrame) -> DataFrame:
    """(row_key, valid_from, valid_until, family_group, client_type): what was known of a subscriber, and when.

    A period starts at each version of either cell, included, and lasts until the
    next one, excluded; the last has no end.  A segment is NULL before its first version.
    """
    wanted = cells.where((F.col("family") == "info") & F.col("qualifier").isin(list(SEGMENTS)))
    versions = wanted.groupBy("row_key", "version").agg(
        *[F.max(F.when(F.col("qualifier") == name, F.struct("value"))).alias(name) for name in SEGMENTS]
    )
    in_time = Window.partitionBy("row_key").orderBy("version")
    return versions.select(
        "row_key",
        F.col("version").alias("valid_from"),
        F.lead("version").over(in_time).alias("valid_until"),
        *[F.last(name, ignorenulls=True).over(in_time)["value"].alias(name) for name in SEGMENTS],
    )


def viewing_with_past_segments(intervals: DataFrame, cells: DataFrame) -> DataFrame:
    """Every interval with the family group and client type that its subscriber had when it started.

    Periods of one subscriber don't overlap, so each interval meets one at most.
    An interval without a subscriber, or from before its first cell, keeps NULLs.
    """
    periods = segment_periods(cells)
    holds = (
        (F.col("box_id").cast("string") == F.col("row_key"))
        & (F.col("start_ms") >= F.col("valid_from"))
        & (F.col("valid_until").isNull() | (F.col("start_ms") < F.col("valid_until")))
    )
    columns = ["source_file", "line_no", "box_id", "channel_number", "start_ms", "duration_ms"]
    return intervals.select(*columns).join(periods, holds, "left").select(*columns, *SEGMENTS)


def run_archive_box_events(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the archive to a new folder, filed by date, and returns it."""
    return store_archive(archive_box_events(events_at(spark, folder)), scratch_dir(spark, "archive"))


def run_viewing_with_past_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the table to a new folder, for reuse by later reports, and returns it."""
    target = scratch_dir(spark, "viewing-segments")
    viewing = viewing_with_past_segments(intervals_at(spark, folder), tables(spark, folder).cells())
    viewing.write.mode("errorifexists").parquet(target)
    return spark.read.schema(viewing.schema).parquet(target)
