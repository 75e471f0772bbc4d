"""Audience at every whole minute, by a sweep over interval boundaries.

A box's intervals are consecutive pieces of its timeline and never overlap,
so the boxes tuned to a channel at minute m are exactly the intervals on that
channel covering m.  Each interval contributes +1 at its first covered minute
and -1 after its last; summing the deltas per (channel, minute) is a partial
aggregation, and a running sum over each channel's change points -- at most
one per minute of the period -- gives the audience between them.  Only the
minutes with a non-zero audience are expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import MS_PER_MINUTE


def minute_counts(
    intervals: DataFrame, from_ms: int, to_ms: int, channel_col: str = "channel_number"
) -> DataFrame:
    """(channel, minute_ms, viewers) for every whole minute in [from_ms, to_ms)."""
    start = F.greatest(F.col("start_ms"), F.lit(from_ms))
    end = F.least(F.col("start_ms") + F.col("duration_ms"), F.lit(to_ms))
    first = start + F.pmod(F.lit(MS_PER_MINUTE) - F.pmod(start, F.lit(MS_PER_MINUTE)), F.lit(MS_PER_MINUTE))
    last = (end - 1) - F.pmod(end - 1, F.lit(MS_PER_MINUTE))
    spans = intervals.select(F.col(channel_col).alias("channel"), first.alias("first"), last.alias("last")).where(
        F.col("first") <= F.col("last")
    )
    deltas = spans.select(
        "channel",
        F.explode(
            F.array(
                F.struct(F.col("first").alias("minute"), F.lit(1).alias("delta")),
                F.struct((F.col("last") + MS_PER_MINUTE).alias("minute"), F.lit(-1).alias("delta")),
            )
        ).alias("d"),
    ).select("channel", "d.minute", "d.delta")
    changes = deltas.groupBy("channel", "minute").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("channel").orderBy("minute")
    running = changes.select(
        "channel",
        "minute",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("viewers"),
        F.lead("minute").over(w).alias("next_minute"),
    ).where((F.col("viewers") > 0) & F.col("next_minute").isNotNull())
    return running.select(
        F.col("channel").alias(channel_col),
        F.explode(F.sequence("minute", F.col("next_minute") - MS_PER_MINUTE, F.lit(MS_PER_MINUTE))).alias("minute_ms"),
        F.col("viewers").cast("bigint").alias("viewers"),
    )
