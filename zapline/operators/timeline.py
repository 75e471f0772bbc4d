"""Each box's events in time order: position, predecessor and successor.

Box order is timestamp, then received_at, source_file and line_no, which is
total once copies of a landed line are removed.  The reports need three
things from it: a 0-based position, the previous event and the next event.

A plain ``Window.partitionBy("box_id")`` would sort every event of a box in
one task, and one lab box sends about a tenth of all lines.  Instead the
window runs per (box, time slice).  Inside a slice ``lag``/``lead`` and
``row_number`` do the work; at the slice edges a small link table -- one row
per non-empty (box, slice), holding its first and last event and its size --
supplies the neighbour across the boundary and the count of events in earlier
slices.  The result is exact for any slice width: slices only bound how much
of one box a single task sorts.

Copies of a landed line are removed first, and the typed events stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import MS_PER_DAY, floor_div
from ..session import stored

BOX_ORDER = ["timestamp", "received_at", "source_file", "line_no"]
DEFAULT_PAYLOAD = ("timestamp", "power", "channel")
# A usual box sends a few events a day: in shorter slices, the link table would be as large as the log.
DEFAULT_SLICE_MS = MS_PER_DAY


def _slice_window() -> Window:
    return Window.partitionBy("box_id", "_slice").orderBy(*BOX_ORDER)


def box_sequence(
    events: DataFrame,
    payload: Sequence[str] = DEFAULT_PAYLOAD,
    slice_ms: int = DEFAULT_SLICE_MS,
    copies: bool = True,
) -> DataFrame:
    """Every distinct event with ``rank``, ``prev`` and ``next`` structs.

    ``rank`` is the 0-based position in the box's order; ``prev`` and ``next``
    hold the ``payload`` fields of the neighbouring events (NULL at the ends).
    Input may contain copies of a landed line; each line is kept once.  Events
    that are stored and hold no copies need neither step: ``copies=False``.
    """
    payload = list(payload)
    w = _slice_window()
    # Copies of a landed line are whole-row repeats: ``distinct`` collapses them
    # in each map task.  The rows are used twice below, so they are stored: the
    # log is parsed once, and only the window sorts events.  Both uses share one
    # shuffle by box and slice, since both name the same filter; the join below
    # would ask for it on one side only.
    once = stored(events.distinct(), "events") if copies else events
    unique = once.withColumn("_slice", floor_div(F.col("timestamp"), slice_ms))
    unique = unique.where(F.col("box_id").isNotNull() & F.col("_slice").isNotNull()).repartition("box_id", "_slice")
    item = F.struct(*[F.col(c) for c in payload])
    x = unique.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        F.lag(item).over(w).alias("_prev"),
        F.lead(item).over(w).alias("_next"),
    )

    # Each slice's first and last event and its size.
    placed = F.struct(*[F.col(c) for c in BOX_ORDER], item.alias("item"))
    ends = unique.groupBy("box_id", "_slice").agg(
        F.min(placed)["item"].alias("_head"), F.max(placed)["item"].alias("_tail"), F.count(F.lit(1)).alias("_size")
    )
    by_slice = Window.partitionBy("box_id").orderBy("_slice")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    link = ends.select(
        "box_id",
        "_slice",
        F.lag("_tail").over(by_slice).alias("_prev_tail"),
        F.lead("_head").over(by_slice).alias("_next_head"),
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
    )

    joined = x.join(link, ["box_id", "_slice"])
    return joined.select(
        *[c for c in events.columns],
        (F.col("_offset") + F.col("_pos") - 1).cast("bigint").alias("rank"),
        F.coalesce("_prev", "_prev_tail").alias("prev"),
        F.coalesce("_next", "_next_head").alias("next"),
    )


def successor_pairs(sequence: DataFrame) -> DataFrame:
    """Rows of ``box_sequence`` that have a successor, with its fields flattened."""
    nxt = sequence.where(F.col("next").isNotNull())
    fields = nxt.schema["next"].dataType.fieldNames()
    return nxt.select("*", *[F.col(f"next.{f}").alias(f"next_{f}") for f in fields]).drop("prev", "next")
