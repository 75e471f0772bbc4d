"""Mixes sources to target sizes along a curriculum that changes over the course of training.

Each source has a target number of words and a schedule that spreads it over
phases of the training.  Adding up the schedule gives the words of the source
that training needs up to any time; inverting that sum gives the time at which
each document's words come up.  Sorting by that time gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from .rows import read_documents

#: Words stand between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source are laid out in this many pieces, so that no task sorts a whole source.
PIECES = 1024
#: Sources weigh 5, 2 and 1 in turn; each weight's share of demand in the four quarters of the training.
WEIGHTS = [5.0, 2.0, 1.0]
PHASES = [[1.6, 1.2, 0.8, 0.4], [1.0, 1.0, 1.0, 1.0], [0.4, 0.8, 1.2, 1.6]]


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weigh_sources(sizes: DataFrame) -> DataFrame:
    """(source, source_size, weight, phases): weights and phases in turn by source name, null last."""
    rank = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(WEIGHTS)

    def pick(values: list[Column]) -> Column:
        return F.get(F.array(*values), F.col("rank"))

    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("rank", rank.cast("int"))
        .select("source", "source_size", pick([F.lit(w) for w in WEIGHTS]).alias("weight"),
                pick([F.array(*map(F.lit, p)) for p in PHASES]).alias("phases"))
    )


def set_targets(sources: DataFrame, share: float, repeats: int) -> DataFrame:
    """Adds ``target``: ``share`` of all words divided by weight, each source at most ``repeats`` times its size.

    What a full source leaves over goes to the others by weight.  Sources fill
    up in the order of size over weight, so one sorted pass finds which are
    full.  The table has a row for each source, not for each document.
    """
    most = F.col("source_size") * repeats
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = (total - F.coalesce(F.sum(most).over(before), F.lit(0))) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # Once a source is not full, no later one is, and all later ones share its level.
    ranked = sources.withColumn("level", level).withColumn("full", most <= F.col("level") * F.col("weight"))
    open_level = F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(Window.partitionBy())
    return ranked.withColumn("open_level", open_level["level"]).select(
        "source", "source_size", "phases",
        F.when(F.col("full"), most.cast("double")).otherwise(F.col("open_level") * F.col("weight")).alias("target"),
    )


def mix_documents(docs: DataFrame, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """doc_id, size, source_size, target, taken, position (0 to 1) and positions, sorted by position.

    ``taken`` counts the words that the mix takes from a document, repeats
    included: whole passes over the source, and in the last pass the documents
    that come first in a fixed random order, the last one in part.
    ``positions`` has one entry for each time that the document is taken, and
    ``position`` is that of the first pass.  Documents without words take none.
    A null source is a source of its own; other columns are ignored.  Every run
    gives the same result, also where ids repeat.
    """
    sizes = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")
    targets = stored(set_targets(weigh_sources(sizes), share, repeats), "targets")
    laid = sizes.withColumn("order", F.xxhash64("doc_id", F.lit("order"))).withColumn("piece", F.pmod("order", F.lit(PIECES)))
    pieces = laid.groupBy("source", "piece").agg(F.sum("size").alias("piece_size"))
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(
        F.col("source").alias("_source"), F.col("piece").alias("_piece"),
        F.coalesce(F.sum("piece_size").over(earlier), F.lit(0)).alias("piece_start"),
    ).join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    inside = Window.partitionBy("source", "piece").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = laid.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("piece") == F.col("_piece"))
    )
    words = F.round("target").cast("long")
    start = F.col("piece_start") + F.col("inside")
    passes = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    rest = words - passes * F.col("source_size")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    # The share of the source's demand that comes before this document's first word, in each pass.
    dues = F.when(words > 0, F.array(*[(start + F.col("source_size") * k) / words for k in range(repeats)])).otherwise(F.array(F.lit(1.0)))
    # Demand up to the end of each phase, then the phase and the place in it where that word is due.
    times = F.expr(
        "transform(dues, due -> case when due >= 1 then 1D else aggregate(phases, named_struct('left', due * sum, 'time', 0D), (done, w) ->"
        " named_struct('left', greatest(0D, done.left - w), 'time', done.time + least(1D, greatest(0D, done.left) / w)),"
        " done -> done.time / size(phases)) end)"
    )
    return (
        placed.withColumn("dues", dues).withColumn("sum", F.expr("aggregate(phases, 0D, (a, w) -> a + w)"))
        .withColumn("times", times)
        .select(
            "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), F.get("times", F.lit(0)).alias("position"),
            F.expr("filter(times, (t, k) -> `size` > 0 and dues[k] < 1)").alias("positions"),
        )
        .orderBy("position", "doc_id")
    )


def run_mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    return mix_documents(read_documents(spark, folder))
