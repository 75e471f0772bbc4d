"""Viewing intervals and channel exits derived from box timelines.

A tune event (channel != '') lasts until the box's next event of any kind.
Power events only end intervals; nothing resumes a channel, no gap is
capped, nothing is split at midnight, and an interval belongs wholly to the
UTC date of its start.  A box's last event has no successor and so no
interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import to_bigint
from ..functions.timefmt import US_PER_MS, utc_date
from .timeline import box_sequence, successor_pairs

INTERVAL_COLUMNS = ["source_file", "line_no", "box_id", "channel", "channel_number", "start_ms", "duration_ms", "date"]


def intervals_from_sequence(sequence: DataFrame) -> DataFrame:
    """Viewing intervals from the rows of ``box_sequence``."""
    pairs = successor_pairs(sequence).where(F.col("channel") != "")
    return pairs.select(
        "source_file",
        "line_no",
        "box_id",
        "channel",
        to_bigint(F.col("channel")).alias("channel_number"),
        F.col("timestamp").alias("start_ms"),
        F.try_subtract(F.col("next_timestamp"), F.col("timestamp")).alias("duration_ms"),
        utc_date(F.col("timestamp")).alias("date"),
    )


def viewing_intervals(events: DataFrame, slice_ms: int | None = None, copies: bool = True) -> DataFrame:
    """Viewing intervals of typed events (copies of a landed line are ignored).

    ``copies=False`` says that the events are stored and each line is there once.
    """
    kwargs = {} if slice_ms is None else {"slice_ms": slice_ms}
    seq = box_sequence(events.select("box_id", "power", "channel", "timestamp", "source_file", "line_no", "received_at"), copies=copies, **kwargs)
    return intervals_from_sequence(seq)


def channel_exits(intervals: DataFrame) -> DataFrame:
    """When each box left each channel, in microseconds: the interval's end times 1000."""
    known = intervals.where(F.col("channel_number").isNotNull())
    end_ms = F.try_add(F.col("start_ms"), F.col("duration_ms"))
    return known.select(
        "source_file",
        "line_no",
        "box_id",
        F.col("channel_number").alias("from_channel"),
        F.try_multiply(end_ms, F.lit(US_PER_MS)).alias("exit_us"),
    )


def tune_events(events: DataFrame) -> DataFrame:
    """Events with a channel, with the channel read as a bigint (NULL if it does not fit)."""
    tunes = events.where(F.col("channel") != "")
    return tunes.withColumn("channel_number", to_bigint(F.col("channel")))
