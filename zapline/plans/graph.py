"""Channel switch graph: where zapping viewers end up.

The score is PageRank on the channel graph whose edge weights are direct
switches between different known channels.  Mass on a channel with no
outgoing switch is spread evenly, as is the 15 % teleport share.  Power
iteration runs on DataFrames; every step is checkpointed to the shared
checkpoint folder, so the plan does not grow and a lost executor recomputes
one step at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .base import tables
from .sequences import channel_switch_matrix, sequence_at

DAMPING = 0.85
TOLERANCE = 1e-11


def transition_weights(matrix: DataFrame, channels: DataFrame) -> DataFrame:
    """(src, dst, p): share of a channel's switches that go to each other known channel."""
    known = channels.select(F.col("number").alias("_n")).where(F.col("_n").isNotNull()).distinct()
    edges = (
        matrix.where(F.col("from_channel") != F.col("to_channel"))
        .join(known, F.col("from_channel") == F.col("_n"), "left_semi")
        .join(known, F.col("to_channel") == F.col("_n"), "left_semi")
        .select(F.col("from_channel").alias("src"), F.col("to_channel").alias("dst"), F.col("switches").cast("double").alias("w"))
    )
    totals = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    return edges.join(totals, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))


def iterations_for(tolerance: float, damping: float) -> int:
    """Power iterations after which the L1 error is below ``tolerance``.

    Each step shrinks the L1 distance to the fixed point by ``damping`` and the
    start is at most 2 away, so ``2 * damping**k <= tolerance`` suffices.
    """
    return max(1, math.ceil(math.log(tolerance / 2.0) / math.log(damping)))


def switch_rank(matrix: DataFrame, channels: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(number, score) for every channel of the channel table; scores sum to 1.

    The score vector is kept as ``x + c``: ``x`` a small table holding the mass
    that arrived along edges, ``c`` the share every channel receives evenly
    (teleport plus dangling mass), carried as a number between steps.  Each
    step is one join and one aggregation over the edge table; the new ``x`` is
    checkpointed and its total gives the next ``c``.
    """
    spark = channels.sparkSession
    checkpoint_dir(spark)
    nodes = channels.select("number").where(F.col("number").isNotNull()).distinct().checkpoint()
    n = nodes.count()
    weights = transition_weights(matrix, channels).checkpoint()
    # In-weight of each channel: the share of a uniform vector it receives along edges.
    inflow = weights.groupBy(F.col("dst").alias("number")).agg(F.sum("p").alias("q"))
    base = nodes.join(inflow, "number", "left").select("number", F.coalesce("q", F.lit(0.0)).alias("q")).checkpoint()
    x = nodes.select("number", F.lit(0.0).alias("x"))
    c = 1.0 / n
    for _ in range(iterations_for(tolerance, damping)):
        along = x.join(weights, x["number"] == weights["src"]).groupBy(F.col("dst").alias("number")).agg(
            F.sum(F.col("x") * F.col("p")).alias("_in")
        )
        new_x = base.join(along, "number", "left").select(
            "number", (F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(c) * F.col("q"))).alias("x")
        ).checkpoint()
        old = x.withColumnRenamed("x", "_old")
        arrived, moved = new_x.join(old, "number").agg(F.sum("x"), F.sum(F.abs(F.col("x") - F.col("_old")))).first()
        new_c = (1.0 - (arrived or 0.0)) / n
        # L1 change of the scores, bounded by the change of x plus the change of the even share.
        change = (moved or 0.0) + n * abs(new_c - c)
        x, c = new_x, new_c
        # Distance to the fixed point is at most damping / (1 - damping) times the last change.
        if change * damping / (1.0 - damping) < tolerance:
            break
    return x.select("number", (F.col("x") + F.lit(c)).alias("score"))


def run_channel_switch_rank(spark: SparkSession, folder: str) -> DataFrame:
    matrix = channel_switch_matrix(sequence_at(spark, folder))
    return switch_rank(matrix, tables(spark, folder).channels())
