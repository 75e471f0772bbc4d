"""Scale-motivated operators against brute force on random small inputs.

The inputs are made up for the tests: random boxes, times and slots, with
ties, repeated lines, zero-length and reversed slots and long spans.
"""

import datetime
import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from zapline.operators.coview import shared_boxes
from zapline.operators.rangejoin import points_in_slots, spans_over_slots
from zapline.operators.sweep import minute_counts
from zapline.operators.timeline import box_sequence

SETTINGS = settings(max_examples=12, deadline=None)
RECEIVED = datetime.datetime(2024, 3, 4)

event = st.tuples(st.integers(1, 3), st.integers(-5, 40), st.sampled_from(["", "1", "2"]), st.integers(0, 2))


@SETTINGS
@given(st.lists(event, min_size=1, max_size=25), st.sampled_from([1, 3, 7, 1000, 10**12]))
def test_box_sequence_matches_plain_order(spark, events, slice_ms):
    rows = []
    for i, (box, ts, channel, copies) in enumerate(events):
        for _ in range(copies + 1):
            rows.append((box, "", channel, ts, "f", i, RECEIVED))
    df = spark.createDataFrame(
        rows, "box_id long, power string, channel string, timestamp long, source_file string, line_no long, received_at timestamp"
    )
    got = {
        r.line_no: (r.rank, r.prev.timestamp if r.prev else None, r.next.timestamp if r.next else None)
        for r in box_sequence(df, slice_ms=slice_ms).collect()
    }
    want = {}
    for box in {e[0] for e in events}:
        mine = sorted((ts, i) for i, (b, ts, _, _) in enumerate(events) if b == box)
        for pos, (ts, i) in enumerate(mine):
            prev = mine[pos - 1][0] if pos else None
            nxt = mine[pos + 1][0] if pos + 1 < len(mine) else None
            want[i] = (pos, prev, nxt)
    assert got == want


# Ends may be given in the wrong unit, so some slots last for centuries.
lengths = st.one_of(st.integers(-3, 30), st.sampled_from([10**6, 10**15, 2**63 - 61]))
slot = st.tuples(st.integers(1, 2), st.integers(0, 60), lengths)
far = st.one_of(st.integers(-5, 100), st.sampled_from([10**14, 2**63 - 1, -(2**63)]))


@SETTINGS
@given(st.lists(slot, max_size=10), st.lists(st.tuples(st.integers(1, 2), far), max_size=15))
def test_points_in_slots_matches_brute_force(spark, slots, points):
    srows = [(i, ch, s, s + length, f"t{i}", "show") for i, (ch, s, length) in enumerate(slots)]
    sdf = spark.createDataFrame(srows, "row long, channel_number long, start_timestamp long, end_timestamp long, title string, type string")
    pdf = spark.createDataFrame([(j, ch, t) for j, (ch, t) in enumerate(points)], "pid long, from_channel long, exit_us long")
    got = sorted((r.pid, r.row) for r in points_in_slots(pdf, sdf, "exit_us", "from_channel", bucket_us=7).collect())
    want = sorted(
        (j, i) for j, (pc, t) in enumerate(points) for i, (ch, s, length) in enumerate(slots) if pc == ch and s < t < s + length
    )
    assert got == want


@SETTINGS
@given(
    st.lists(slot, max_size=10),
    st.lists(st.tuples(st.integers(1, 2), st.integers(-20, 80), st.one_of(st.integers(-2, 120), st.just(10**16))), max_size=12),
)
def test_spans_over_slots_matches_brute_force(spark, slots, spans):
    srows = [(i, ch, s, s + length) for i, (ch, s, length) in enumerate(slots)]
    sdf = spark.createDataFrame(srows, "row long, channel_number long, start_timestamp long, end_timestamp long")
    xdf = spark.createDataFrame([(j, ch, s, s + n) for j, (ch, s, n) in enumerate(spans)], "sid long, ch long, s long, e long")
    joined = spans_over_slots(xdf, sdf, "s", "e", "ch", bucket_us=5, growth=3)
    got = sorted((r.sid, r.row) for r in joined.collect())
    want = sorted(
        (j, i)
        for j, (xc, xs, n) in enumerate(spans)
        for i, (ch, s, length) in enumerate(slots)
        if xc == ch and length > 0 and n > 0 and xs < s + length and xs + n > s
    )
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(0, 600_000), st.integers(0, 400_000)), max_size=12))
def test_minute_counts_matches_brute_force(spark, intervals):
    df = spark.createDataFrame(
        [(i, ch, s, d) for i, (ch, s, d) in enumerate(intervals)], "box_id long, channel_number long, start_ms long, duration_ms long"
    )
    lo, hi = 60_000, 720_000
    got = sorted((r.channel_number, r.minute_ms, r.viewers) for r in minute_counts(df, lo, hi).collect())
    want = []
    for ch in (1, 2):
        for m in range(lo, hi, 60_000):
            n = sum(1 for c, s, d in intervals if c == ch and s <= m < s + d)
            if n:
                want.append((ch, m, n))
    assert got == sorted(want)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 12), st.integers(1, 6)), max_size=40))
def test_shared_boxes_matches_brute_force(spark, pairs):
    df = spark.createDataFrame(pairs or [(0, 0)], "box_id long, number long")
    if not pairs:
        df = df.where("box_id > 0")
    got = sorted(tuple(r) for r in shared_boxes(df).collect())
    by_box = {}
    for box, ch in pairs:
        by_box.setdefault(box, set()).add(ch)
    counts = {}
    for chans in by_box.values():
        for a, b in itertools.combinations(sorted(chans), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    assert got == sorted((a, b, n) for (a, b), n in counts.items())
