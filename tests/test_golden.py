"""The reports on a small hand-checked dataset."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from zapline.operators.ingest import accepted_events
from zapline.operators.viewing import channel_exits, viewing_intervals
from zapline.plans import campaigns, duration, reach, schedule
from zapline.plans.base import channel_category_bridge
from zapline.sources.cells import load_subscribers

D1 = str(date(2013, 6, 1))
D2 = str(date(2013, 6, 2))


@pytest.fixture(scope="module")
def data(spark):
    log = fx.log_frame(spark, copies=2)
    events = accepted_events(log, dedupe=False)
    return {
        "events": events,
        "channels": fx.channels_frame(spark),
        "slots": fx.slots_frame(spark),
        "cells": fx.cells_frame(spark),
        "intervals": viewing_intervals(events),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ads_per_channel(data):
    assert sorted(rows(schedule.ads_per_channel(data["slots"], data["channels"]))) == [("One", 1), ("Two", 2)]


def test_audience_per_segment(data):
    fam = reach.audience_per_family_group(data["events"], data["cells"])
    assert sorted(rows(fam)) == [("family", 2)]
    kind = reach.audience_per_client_type(data["events"], data["cells"])
    assert sorted(rows(kind)) == [("basic", 2), ("premium", 1)]


def test_top_channels(data):
    got = rows(reach.top_channels(data["events"], data["channels"]).orderBy("rank"))
    assert got == [(1, "Two", 3), (2, "One", 2), (3, "Five", 1), (4, "Four", 1), (5, "Six", 1), (6, "Three", 1)]


def test_top_channels_cuts_ties(data):
    got = rows(reach.top_channels(data["events"], data["channels"], k=3).orderBy("rank"))
    assert got == [(1, "Two", 3), (2, "One", 2), (3, "Five", 1)]


def test_top_categories(data):
    got = rows(reach.top_categories(data["events"], data["channels"]).orderBy("rank"))
    assert got == [
        (1, "Sports", 4),
        (2, "_Movies", 3),
        (3, "Local_News", 2),
        (4, "Anime", 1),
        (5, "Kids", 1),
        (6, "Music", 1),
        (7, None, 1),
    ]


def test_bridge(data):
    got = sorted(rows(channel_category_bridge(data["channels"])), key=lambda r: (r[0], r[1] or ""))
    assert got == [
        (1, "Local_News"),
        (1, "Sports"),
        (2, "Sports"),
        (2, "_Movies"),
        (3, "Anime"),
        (3, "Kids"),
        (4, None),
        (5, "Music"),
        (5, "Music"),
        (7, "Docs"),
    ]


def test_viewing_intervals(data):
    got = sorted((r.box_id, r.channel, r.duration_ms) for r in data["intervals"].collect())
    assert got == sorted(
        [
            (1, "1", 3000),
            (1, "2", 2000),
            (1, "1", 3001),
            (2, "1", 3000),
            (2, "1", 2000),
            (2, "99", 1000),
            (3, "2", 3000),
            (3, "4", 0),
            (3, "5", 1000),
            (9, "2", 2000),
            (9, "2", 500),
        ]
    )


def test_interval_dates_follow_start(data):
    crossing = data["intervals"].where(F.col("line_no") == 10).collect()[0]
    assert crossing.date == D1 and crossing.duration_ms == 3000


def test_avg_duration_by_channel(data):
    got = rows(duration.avg_duration_by_channel(data["intervals"], data["channels"]).drop("number"))
    assert sorted(got) == sorted([("One", D1, 5500), ("Two", D1, 2500), ("Four", D2, 0), ("Five", D2, 1000)])


def test_avg_duration_by_category(data):
    got = rows(duration.avg_duration_by_category(data["intervals"], data["channels"]))
    assert sorted(got, key=str) == sorted(
        [("Sports", D1, 4625), ("Local_News", D1, 5500), ("_Movies", D1, 2500), (None, D2, 0), ("Music", D2, 2000)],
        key=str,
    )


def test_worst_ads(data):
    matches = schedule.exits_in_slots(channel_exits(data["intervals"]), data["slots"])
    got = rows(schedule.worst_titles(matches).orderBy("rank"))
    assert got == [(1, "Cola", 3), (2, "Match", 2), (3, "Cars", 1), (4, "Promo", 1), (5, "Soap", 1)]
    only = rows(schedule.worst_titles(matches, slot_type="ads").orderBy("rank"))
    assert only == [(1, "Cola", 3), (2, "Cars", 1), (3, "Soap", 1)]


def test_slot_with_its_end_in_nanoseconds(spark, data):
    slots = data["slots"].union(
        spark.createDataFrame([(7, (fx.T0 + 3000) * 1000, (fx.T0 + 9000) * 10**6, 2, "Endless", "ads", None, None)], data["slots"].schema)
    )
    exits = channel_exits(data["intervals"])
    # Exits from channel 2 after 3,000 ms: at 6,000, 3,500 and on the next day; the one at 3,000 is not inside.
    got = {r.title: r.number_left for r in schedule.worst_titles(schedule.exits_in_slots(exits, slots)).collect()}
    assert got == {"Cola": 3, "Match": 2, "Cars": 1, "Promo": 1, "Soap": 1, "Endless": 3}
    per_slot = {r.row: (r.exits, r.boxes) for r in schedule.exits_per_slot(schedule.exits_in_slots(exits, slots)).collect()}
    assert per_slot[7] == (3, 3)
    # Boxes 1, 3 and 9 watched channel 2 after 3,000 ms.
    assert {r.row: r.viewers for r in schedule.slot_audience(data["intervals"], slots).collect()}[7] == 3
    assert {r.title: r.viewers for r in schedule.title_reach(data["intervals"], slots).collect()}["Endless"] == 3
    frequency = [tuple(r) for r in campaigns.ad_exposure_frequency(data["intervals"], slots).collect()]
    assert ("Endless", 1, 3) in frequency
    assert campaigns.media_plan(data["intervals"], slots, picks=1).first().title == "Endless"


def test_load_subscribers(data):
    got = sorted(rows(load_subscribers(data["cells"])))
    assert got[0] == (1, "family", "basic", None)
    assert (3, None, "basic", None) in got


def test_schedule_anomalies_on_made_up_slots(spark, data):
    from zapline.sources.tables import SLOT_SCHEMA

    rows = [
        (1, 10, 20, 1, "A", "show", None, None),
        (2, 10, 20, 1, "A", "show", None, None),
        (3, None, 20, 1, None, None, None, None),
        (4, None, 20, 1, None, None, None, None),
        (5, 30, 30, 99, "B", "Ads", None, None),
        (6, 40, 50, None, "C", "ads", None, None),
    ]
    got = [tuple(r) for r in schedule.schedule_anomalies(spark.createDataFrame(rows, SLOT_SCHEMA), data["channels"]).collect()]
    assert sorted(got, key=str) == sorted(
        [
            (2, 1, "repeated"),
            (3, 1, "missing_bounds"),
            (3, 1, "missing_title"),
            (3, 1, "missing_type"),
            (4, 1, "missing_bounds"),
            (4, 1, "missing_title"),
            (4, 1, "missing_type"),
            (4, 1, "repeated"),
            (5, 99, "non_positive"),
            (5, 99, "unknown_channel"),
            (5, 99, "odd_type"),
            (6, None, "unknown_channel"),
        ],
        key=str,
    )
