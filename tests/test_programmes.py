"""Programme audiences, past segments and the archive on made-up rows, with results worked out by hand."""

import datetime

import pytest

from zapline.operators.ingest import accepted_events
from zapline.plans.history import archive_box_events, store_archive, viewing_with_past_segments
from zapline.plans.programmes import audience_flow, programme_stay_curves, viewing_by_box_and_title
from zapline.sources.tables import CELL_SCHEMA, STB_LOG_SCHEMA

MIN = 60_000
SLOTS = "row long, channel_number long, start_timestamp long, end_timestamp long, title string, type string"


def slots(spark, *rows):
    """Slots given as (row, channel, first minute, last minute, title, type)."""
    return spark.createDataFrame([(r, c, s * MIN * 1000, e * MIN * 1000, t, k) for r, c, s, e, t, k in rows], SLOTS)


def intervals(spark, *rows):
    """Intervals given as (box, channel, first minute, last minute)."""
    data = [("f", i, b, c, int(s * MIN), int((e - s) * MIN)) for i, (b, c, s, e) in enumerate(rows)]
    return spark.createDataFrame(
        data, "source_file string, line_no long, box_id long, channel_number long, start_ms long, duration_ms long"
    )


def test_stay_curve_does_not_take_the_end_for_leaving(spark):
    shows = slots(spark, (1, 1, 0, 10, "Show", "show"), (2, 1, 0, 10, "Show", None), (3, 2, 0, 9, None, None), (4, 1, 0, 9, "Cola", "ads"))
    shows = shows.where("row <> 2").union(shows.where("row = 1").selectExpr("9L", "* except (row)"))  # the same slot sent twice
    seen = intervals(spark, (1, 1, 0, 1), (2, 1, 0, 10), (3, 1, 8, 30), (4, 1, 0, 3), (5, 2, 0, 0.5), (6, None, 0, 2))
    got = {(r.title, r.minute): (r.leavings, r.staying) for r in programme_stay_curves(seen, shows).collect()}
    # One of four left after a minute; after three, one of the two whose stay was no shorter.
    assert set(got) == {("Show", 1), ("Show", 3), (None, 1)}
    assert got["Show", 1] == (1, pytest.approx(0.75)) and got["Show", 3] == (1, pytest.approx(0.375))
    assert got[None, 1] == (1, 0.0)
    assert programme_stay_curves(seen.limit(0), shows).collect() == []


def test_audience_flow_tells_kept_won_joined_and_lost(spark):
    shows = slots(spark, (1, 1, 0, 10, "A", None), (2, 1, 10, 20, "B", "show"), (3, 1, 30, 40, "C", "show"), (4, 2, 0, 9, "D", "show"))
    seen = intervals(spark, (1, 1, 0, 15), (2, 7, 0, 12), (2, 1, 12, 20), (3, 1, 11, 12), (3, 1, 13, 14), (4, 1, 0, 5), (5, None, 0, 11), (5, 1, 11, 12))
    got = {tuple(r) for r in audience_flow(seen, shows).collect()}
    assert got == {(2, 1, "B", 1, 4, 1, 1, 2, 1), (3, 1, "C", 2, 0, 0, 0, 0, 4)}


def test_adverts_take_their_time_from_the_programme(spark):
    shows = slots(spark, (1, 1, 0, 10, "Film", "show"), (2, 1, 4, 5, "Cola", "ads"), (3, 1, 4, 5, "Cola", "ads"), (4, 1, 12, 13, "Cola", "ads"))
    seen = intervals(spark, (1, 1, 0, 11), (2, 1, 4.5, 12.5), (3, 2, 0, 9))
    got = {tuple(r) for r in viewing_by_box_and_title(seen, shows).collect()}
    us = MIN * 1000
    assert got == {
        (1, "Film", "show", 9 * us, 1),
        (1, "Cola", "ads", us, 1),
        (2, "Film", "show", 5 * us, 1),
        (2, "Cola", "ads", us, 2),
    }


def test_later_segments_leave_past_viewing_alone(spark):
    cells = spark.createDataFrame(
        [("7", "info", "family_group", 20, "b "), ("7", "info", "family_group", 10, "a"), ("7", "info", "client_type", 15, ""),
         ("7", "other", "client_type", 1, "x"), ("08", "info", "client_type", 1, "x")],
        CELL_SCHEMA,
    )
    starts = [(7, 5), (7, 10), (7, 19), (7, 20), (8, 30)]
    data = [("f", i, box, None, start, 1) for i, (box, start) in enumerate(starts)]
    seen = spark.createDataFrame(
        data, "source_file string, line_no long, box_id long, channel_number long, start_ms long, duration_ms long"
    )
    got = {r.line_no: (r.family_group, r.client_type) for r in viewing_with_past_segments(seen, cells.union(cells)).collect()}
    assert got == {0: (None, None), 1: ("a", None), 2: ("a", ""), 3: ("b ", ""), 4: (None, None)}


def test_archive_keeps_an_event_once_and_counts_its_lines(spark, tmp_path):
    def landed(hour):
        return datetime.datetime(2024, 3, 4, hour)

    lines = [
        ("a", 1, landed(5), '{"box_id":1,"timestamp":0,"channel":7}'),
        ("a", 1, landed(5), '{"box_id":1,"timestamp":0,"channel":7}'),
        ("b", 1, landed(3), '{"box_id":1,"timestamp":0,"channel":"07","extra":1}'),
        ("b", 2, landed(3), '{"box_id":1,"timestamp":0,"power":"OFF"}'),
        ("b", 3, landed(3), '{"box_id":1,"timestamp":86400000,"power":"off"}'),
    ]
    archive = archive_box_events(accepted_events(spark.createDataFrame(lines, STB_LOG_SCHEMA)))
    stored = store_archive(archive, str(tmp_path / "archive"))
    assert stored.columns == archive.columns
    assert {tuple(r) for r in stored.collect()} == {
        (1, 0, "", "7", "1970-01-01", landed(3), 2),
        (1, 0, "OFF", "", "1970-01-01", landed(3), 1),
        (1, 86_400_000, "off", "", "1970-01-02", landed(3), 1),
    }
    assert {p.name for p in (tmp_path / "archive").glob("date=*")} == {"date=1970-01-01", "date=1970-01-02"}
