from pathlib import Path

import pytest

from zapline.operators.viewed_time import viewed_time
from zapline.plans import campaigns
from zapline.plans.base import intervals_at, tables
from zapline.plans.schedule import interval_slot_watches
from zapline.session import checkpoint_dir

INTERVALS = "box_id long, channel_number long, start_ms long, duration_ms long"
SLOTS = "row long, channel_number long, start_timestamp long, end_timestamp long, title string"


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_media_plan_equals_greedy_picks(spark, data_root, name):
    folder = f"{data_root}/{name}"
    boxes: dict = {}
    for row, box in interval_slot_watches(intervals_at(spark, folder), tables(spark, folder).slots()).collect():
        boxes.setdefault(row, set()).add(box)
    want, reached = [], set()
    while len(want) < 10:
        best = min(boxes, key=lambda r: (-len(boxes[r] - reached), r), default=None)
        if best is None or not boxes[best] - reached:
            break
        new = len(boxes[best] - reached)
        reached |= boxes[best]
        want.append((len(want) + 1, best, new, len(reached)))
    got = sorted((r.pick, r.row, r.new_boxes, r.reached) for r in campaigns.run_media_plan(spark, folder).collect())
    assert got == want and got


def test_media_plan_ends_early_and_breaks_ties_by_row(spark):
    intervals = spark.createDataFrame([(1, 1, 0, 10), (2, 1, 0, 10), (3, 2, 0, 10), (4, None, 0, 10)], INTERVALS)
    slots = spark.createDataFrame([(9, 1, 0, 5000, "a"), (5, 1, 0, 5000, "b"), (7, 2, 0, 5000, None), (8, 3, 0, 5000, "c")], SLOTS)
    rows = campaigns.media_plan(intervals, slots).orderBy("pick").collect()
    assert [tuple(r) for r in rows] == [(1, 5, 1, "b", 2, 2), (2, 7, 2, None, 1, 3)]
    assert campaigns.media_plan(intervals.limit(0), slots).collect() == []


def test_viewed_time_across_slices_and_extreme_clocks(spark):
    spans = [(1, 1, 5, 30), (2, 1, 0, 7), (3, 2, -25, 60), (4, None, 3, 4), (5, 2, -(2**62), 2**62 + 12), (6, 1, 9, 0)]
    slots = [(1, 1, 5500, 20250, "a"), (2, 2, -30000, 1, "b"), (3, None, 0, 40000, "c"), (4, 7, 90000, 99000, "d")]
    result = viewed_time(spark.createDataFrame(spans, INTERVALS), spark.createDataFrame(slots, SLOTS), slice_ms=10)
    got = {r.row: (r.own_us, int(r.every_us)) for r in result.collect()}
    for row, channel, start, end, _ in slots:
        seen = [(c, max(0, min((s + d) * 1000, end) - max(s * 1000, start))) for _, c, s, d in spans]
        assert got[row] == (sum(us for c, us in seen if c == channel and c is not None), sum(us for _, us in seen))


def test_edges_that_cancel_out_are_not_stored(spark):
    tables = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(tables.glob("edges-*"))
    spans = spark.createDataFrame([(1, 1, 0, 10), (1, 2, 10, 10)], INTERVALS)
    viewed_time(spans, spark.createDataFrame([(1, 1, 0, 5000, "a")], SLOTS))
    (edges,) = set(tables.glob("edges-*")) - before
    # Two for each channel; for all channels together, the change at 10 leaves nothing.
    assert spark.read.parquet(str(edges)).count() == 6
