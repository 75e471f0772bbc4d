"""Joins of times and time spans against schedule slots.

Every exit is compared only with slots of its own channel, and channels are
few, so a join on the channel alone would put a fifth of all exits and a
whole channel's schedule in one task.  Slots are therefore cut into fixed
time buckets and the join key is (channel, bucket); the exact strict range
test is kept as a join condition.

* There are several grids of buckets, each ``GROWTH`` times coarser than the one
  below.  A slot lies on the narrowest grid whose buckets are as long as it is, so
  it touches two buckets at most, be it a minute or a century long.
* A point (an exit) is looked up once on every grid that has slots.  It lies in
  one bucket there, so nothing is counted twice.
* A span (a viewing interval) has a grid of its own length as well, and meets the
  slots of each grid on the coarser of the two, where both touch two buckets at
  most.  A pair is kept only in the bucket that holds the later of the two starts,
  so every overlapping pair is found exactly once.

The slot side -- the schedule, a dimension table -- is the one repeated on several
grids.  The grids in use, at most a dozen numbers, are read before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import MS_PER_HOUR, US_PER_MS, floor_div

DEFAULT_BUCKET_US = MS_PER_HOUR * US_PER_MS
GROWTH = 8
LONGEST = 2**63 - 1


def bounded_slots(slots: DataFrame) -> DataFrame:
    """Slots with both bounds and a positive length."""
    return slots.where(
        F.col("start_timestamp").isNotNull()
        & F.col("end_timestamp").isNotNull()
        & (F.col("end_timestamp") > F.col("start_timestamp"))
    )


def valid_slots(slots: DataFrame) -> DataFrame:
    """Slots that can match anything: both bounds, a positive length and a channel."""
    return bounded_slots(slots).where(F.col("channel_number").isNotNull())


def grid_widths(narrowest: int, growth: int) -> list[int]:
    widths = [narrowest]
    while widths[-1] * growth <= LONGEST:
        widths.append(widths[-1] * growth)
    return widths


def grid_for(lo: Column, hi: Column, widths: list[int]) -> Column:
    """The narrowest bucket width that is no shorter than the range from ``lo`` to ``hi``."""
    length = F.coalesce(F.try_subtract(hi, lo), F.lit(LONGEST))
    return F.coalesce(*[F.when(length <= w, F.lit(w)) for w in widths], F.lit(widths[-1])).cast("bigint")


def _buckets(lo: Column, hi: Column, width: Column) -> Column:
    """Bucket numbers touched by the closed range [lo, hi]."""
    return F.sequence(floor_div(lo, width), floor_div(hi, width))


def _grids_in_use(slots: DataFrame) -> Column:
    """The widths of all grids that have slots, as a constant array."""
    used = sorted(r[0] for r in slots.select("_grid").distinct().collect())
    return F.array(*[F.lit(w) for w in used]).cast("array<bigint>")


def points_in_slots(
    points: DataFrame,
    slots: DataFrame,
    time_col: str,
    channel_col: str,
    bucket_us: int = DEFAULT_BUCKET_US,
    growth: int = GROWTH,
) -> DataFrame:
    """Pairs (point, slot) with the same channel and start < time < end, strictly.

    Points keep all their columns; slot columns are prefixed with nothing and
    must not clash with them.
    """
    first, last = F.col("start_timestamp") + 1, F.col("end_timestamp") - 1
    inner = valid_slots(slots).where(F.col("start_timestamp") < last)
    placed = inner.withColumn("_grid", grid_for(first, last, grid_widths(bucket_us, growth)))
    cut = placed.select("*", F.explode(_buckets(first, last, F.col("_grid"))).alias("_bucket"))
    keyed = points.where(F.col(time_col).isNotNull()).select("*", F.explode(_grids_in_use(placed)).alias("_grid"))
    keyed = keyed.withColumn("_bucket", floor_div(F.col(time_col), F.col("_grid")))
    cond = (
        (keyed[channel_col] == cut["channel_number"])
        & (keyed["_grid"] == cut["_grid"])
        & (keyed["_bucket"] == cut["_bucket"])
        & (keyed[time_col] > cut["start_timestamp"])
        & (keyed[time_col] < cut["end_timestamp"])
    )
    joined = keyed.join(cut, cond)
    return joined.drop(keyed["_bucket"]).drop(cut["_bucket"]).drop(keyed["_grid"]).drop(cut["_grid"])


def spans_over_slots(
    spans: DataFrame,
    slots: DataFrame,
    start_col: str,
    end_col: str,
    channel_col: str,
    bucket_us: int = DEFAULT_BUCKET_US,
    growth: int = GROWTH,
) -> DataFrame:
    """Pairs (span, slot) with the same channel and a positive overlap.

    Overlap means span start < slot end and span end > slot start, so empty
    spans never match.  Each pair appears once.
    """
    widths = grid_widths(bucket_us, growth)
    begin, end = F.col("start_timestamp"), F.col("end_timestamp")
    placed = valid_slots(slots).withColumn("_grid", grid_for(begin, end, widths))
    # A slot waits for spans on its own grid and on all coarser ones.
    coarser = F.filter(F.array(*[F.lit(w) for w in widths]).cast("array<bigint>"), lambda w: w >= F.col("_grid"))
    graded = placed.select("*", F.explode(coarser).alias("_width"))
    cut = graded.select("*", F.explode(_buckets(begin, end - 1, F.col("_width"))).alias("_bucket"))

    s, e = F.col(start_col), F.col(end_col)
    sized = spans.where(s.isNotNull() & e.isNotNull() & (e > s)).select("*", F.explode(_grids_in_use(placed)).alias("_grid"))
    sized = sized.withColumn("_width", F.greatest("_grid", grid_for(s, e, widths)))
    keyed = sized.select("*", F.explode(_buckets(s, e - 1, F.col("_width"))).alias("_bucket"))

    later_start = F.greatest(keyed[start_col], cut["start_timestamp"])
    cond = (
        (keyed[channel_col] == cut["channel_number"])
        & (keyed["_grid"] == cut["_grid"])
        & (keyed["_width"] == cut["_width"])
        & (keyed["_bucket"] == cut["_bucket"])
        & (keyed[start_col] < cut["end_timestamp"])
        & (keyed[end_col] > cut["start_timestamp"])
        & (floor_div(later_start, keyed["_width"]) == keyed["_bucket"])
    )
    joined = keyed.join(cut, cond)
    for name in ("_grid", "_width", "_bucket"):
        joined = joined.drop(keyed[name]).drop(cut[name])
    return joined
