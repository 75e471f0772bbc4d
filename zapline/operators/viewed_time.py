"""Viewing time inside time spans, without pairing spans and viewing intervals.

All viewing up to a moment t adds up to t times the number of intervals begun
less those ended, minus the sum of the begun starts less the ended ends.  Both
sums are running sums over interval edges, so the viewing inside a span is a
difference of two lookups, however many boxes were watching.  Edges are first
counted per channel and millisecond, then summed per slice of time, so no task
holds more than the milliseconds of one slice.  Edges that cancel out are dropped:
a box that changes channel ends one interval and begins the next at the same time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import MS_PER_HOUR, US_PER_MS, floor_div
from ..session import stored

# Sums of edge times outgrow a bigint.
WIDE = "decimal(38,0)"


def _per_scope(df: DataFrame) -> DataFrame:
    """Each row once for its own channel and once for all channels together (``every``)."""
    scoped = df.withColumn("every", F.explode(F.array(F.lit(True), F.lit(False))))
    return scoped.withColumn("channel_number", F.when(~F.col("every"), F.col("channel_number")))


def viewed_time(intervals: DataFrame, slots: DataFrame, slice_ms: int = MS_PER_HOUR) -> DataFrame:
    """(row, own_us, every_us): microseconds watched inside each slot, on its channel and on any channel.

    Slots need both bounds and a positive length.  A slot without a channel has
    an ``own_us`` of 0; intervals without a channel number count for any channel.
    """
    end = F.try_add(F.col("start_ms"), F.col("duration_ms"))
    edges = intervals.where(end.isNotNull()).select(
        "channel_number",
        F.explode(F.array(F.struct(F.col("start_ms").alias("ms"), F.lit(1).alias("step")),
                          F.struct(end.alias("ms"), F.lit(-1).alias("step")))).alias("edge"),
    ).select("channel_number", "edge.*")
    known = F.col("every") | F.col("channel_number").isNotNull()
    scope = ["every", "channel_number", "slice"]
    counted = stored(
        _per_scope(edges).where(known).groupBy("every", "channel_number", "ms").agg(F.sum("step").alias("step"))
        .where(F.col("step") != 0).withColumn("slice", floor_div(F.col("ms"), slice_ms)),
        "edges",
    )
    moments = slots.select(
        "row", "channel_number",
        F.explode(F.array(F.struct(F.col("start_timestamp").alias("at_us"), F.lit(-1).alias("sign")),
                          F.struct(F.col("end_timestamp").alias("at_us"), F.lit(1).alias("sign")))).alias("m"),
    ).select("row", "channel_number", "m.*").withColumn("ms", floor_div(F.col("at_us"), US_PER_MS))
    asked = _per_scope(moments).withColumn("slice", floor_div(F.col("ms"), slice_ms)).withColumn("step", F.lit(0).cast("bigint"))
    laid = counted.unionByName(asked, allowMissingColumns=True)

    def sums(over: Callable[[Column], Column]) -> list[Column]:
        step = F.col("step").cast(WIDE)
        return [over(F.sum(step)), over(F.sum((step * F.col("ms").cast(WIDE)).cast(WIDE)))]

    so_far = Window.partitionBy(*scope).orderBy("ms")
    n, total = sums(lambda c: c.over(so_far))
    inside = laid.withColumn("n", n).withColumn("total", total).where(F.col("row").isNotNull())

    earlier = Window.partitionBy("every", "channel_number").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    n, total = sums(lambda c: c)
    slices = laid.groupBy(*scope).agg(n.alias("n"), total.alias("total")).select(
        *[F.col(c).alias(f"_{c}") for c in scope],
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("total_before"),
    )
    found = inside.join(slices, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in scope])
    viewed = F.expr(
        f"cast(at_us as {WIDE}) * cast(n + n_before as {WIDE}) - {US_PER_MS} * cast(total + total_before as {WIDE})"
    ).cast(WIDE)
    part = F.col("sign") * viewed
    return found.groupBy("row").agg(
        F.sum(F.when(~F.col("every"), part)).cast("bigint").alias("own_us"), F.sum(F.when(F.col("every"), part)).alias("every_us")
    )
