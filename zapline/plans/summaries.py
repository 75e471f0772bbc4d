"""Reach from small stored summaries, which answer any mix of days, segments and channels without the log.

A summary is a HyperLogLog sketch of the boxes that tuned a channel on one day.
It takes 16 KB at most, however many boxes it covers, and sketches merge without
loss: the merged one is what a sketch of all the boxes together would be.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefmt import utc_date
from ..session import stored
from .base import events_at, family_groups, known_tunes, tables

# Log2 of a sketch's registers; the standard error is about 0.8 / sqrt(2 ** 14), or 0.7 per cent.
SKETCH_BITS = 14
FIRST_DATE, LAST_DATE = datetime.date(2024, 3, 4), datetime.date(2024, 3, 31)


def reach_summaries(events: DataFrame, channels: DataFrame, cells: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """(family_group, number, date, boxes): one sketch per family group, known channel and UTC date."""
    tuned = known_tunes(events, channels).select("box_id", "number", utc_date(F.col("timestamp")).alias("date")).distinct()
    groups = family_groups(cells).withColumnRenamed("number", "box_number")
    joined = tuned.join(groups, tuned["box_id"] == groups["box_number"])
    return joined.groupBy("family_group", "number", "date").agg(F.hll_sketch_agg("box_id", bits).alias("boxes"))


def combined_reach(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimated distinct boxes per value of ``by``, any of the summaries' columns; none of them gives the total."""
    return summaries.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("boxes")).cast("double").alias("boxes_est"))


def cumulative_reach(summaries: DataFrame, first: datetime.date = FIRST_DATE, last: datetime.date = LAST_DATE) -> DataFrame:
    """(family_group, number, date, boxes_est): boxes reached from ``first`` to each date, both included.

    Rows begin with the first date that reached a box, and each later date has one.
    """
    in_period = summaries.where(F.col("date").between(str(first), str(last))).withColumn("day", F.to_date("date"))
    by_day = Window.partitionBy("family_group", "number").orderBy("day")
    so_far = F.hll_union_agg("boxes").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    # A total holds until the day before the next date with a summary.
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last))
    totals = in_period.select(
        "family_group", "number", "day", until.alias("until"), F.hll_sketch_estimate(so_far).cast("double").alias("boxes_est")
    )
    dates = F.sequence("day", "until").cast("array<string>")
    return totals.select("family_group", "number", F.explode(dates).alias("date"), "boxes_est")


def run_cumulative_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the summaries and computes the report from them alone."""
    t = tables(spark, folder)
    summaries = reach_summaries(events_at(spark, folder, dedupe=False), t.channels(), t.cells())
    return cumulative_reach(stored(summaries, "reach-summaries"))
