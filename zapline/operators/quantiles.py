"""Exact quantiles of large groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

#: Ranges of values for each doubling; a range holds well under a hundredth of the span of its values.
RANGES_PER_DOUBLING = 256


def exact_quantiles(df: DataFrame, group: str, value: str, count: str, shares: Mapping[str, str], largest: str) -> DataFrame:
    """Per ``group``: row ``count``, the ``largest`` value and a column for each of ``shares``.

    ``shares`` maps a column name to a share as decimal text, such as "0.9".
    Its quantile is the smallest non-negative value that at least that share of
    the rows do not exceed.  Equal values are counted first.  The count of each
    range of values then tells which range holds the wanted row, and only that
    range's values are put in order, so no task holds a group.
    """
    times = stored(df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_times")), "value-counts")
    known = times.where(F.col(value).isNotNull()).withColumn("_range", F.floor(F.log2(F.col(value) + 1.0) * RANGES_PER_DOUBLING))
    below = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = known.groupBy(group, "_range").agg(F.sum("_times").alias("_in")).select(
        group,
        "_range",
        "_in",
        F.coalesce(F.sum("_in").over(below), F.lit(0)).alias("_below"),
        F.sum("_in").over(Window.partitionBy(group)).alias("_all"),
    )
    asked = F.explode(F.array(*[F.struct(F.lit(k).alias("name"), F.lit(v).cast("decimal(9,8)").alias("share")) for k, v in shares.items()]))
    wanted = ranges.withColumn("_q", asked).withColumn("_rank", F.greatest(F.lit(1), F.ceil(F.col("_all") * F.col("_q.share"))))
    wanted = wanted.where("_below < _rank and _rank <= _below + _in").select(group, "_range", "_below", "_rank", F.col("_q.name").alias("_name"))
    upto = Window.partitionBy(group, "_name").orderBy(value)
    found = (
        known.join(wanted, [group, "_range"])
        .withColumn("_upto", F.col("_below") + F.sum("_times").over(upto))
        .where("_upto >= _rank")
        .groupBy(group)
        .agg(*[F.min(F.when(F.col("_name") == k, F.col(value))).alias(k) for k in shares])
    )
    totals = times.groupBy(group).agg(F.sum("_times").alias(count), F.max(value).alias(largest))
    return totals.join(found, group, "left").select(group, count, *shares, largest)
