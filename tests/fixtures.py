"""A small hand-made dataset whose report results are worked out by hand.

All rows are made up for the tests.  Times are millisecond offsets from
T0 = 2013-06-01 00:00 UTC; slot bounds are (T0 + offset) * 1000.
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import DataFrame, SparkSession

from zapline.sources.tables import CELL_SCHEMA, CHANNEL_SCHEMA, SLOT_SCHEMA, STB_LOG_SCHEMA

T0 = 1370044800000
RECEIVED = datetime.datetime(2013, 6, 3, 0, 0, 0)
FILE = "landing/stb/2013/06/03/00/test-a.jsonl"

# (line_no, box_id, power, channel, offset_ms); line_no breaks ties of equal times.
EVENTS = [
    (1, 1, "on", "", 0),
    (2, 1, "", "1", 1000),
    (3, 1, "", "2", 4000),
    (4, 1, "", "1", 6000),
    (5, 1, "off", "", 9001),
    (6, 2, "", "1", 2000),
    (7, 2, "", "1", 5000),
    (8, 2, "", "99", 7000),
    (9, 2, "", "3", 8000),
    (10, 3, "", "2", 86399000),
    (11, 3, "", "4", 86402000),
    (12, 3, "", "5", 86402000),
    (13, 3, "off", "", 86403000),
    (14, 4, "on", "", 500),
    (15, 9, "", "6", 3500),
    (16, 9, "", "2", 1000),
    (17, 9, "", "2", 3000),
]

CHANNELS = [
    (1, "One", "Sports,Local News"),
    (2, "Two", "Sports, Movies"),
    (3, "Three", "Kids(Anime)"),
    (4, "Four", None),
    (5, "Five", "Music,Music"),
    (6, "Six", ""),
    (7, "Seven", "Docs"),
]

# (row, channel, start offset, end offset, title, type)
SLOTS = [
    (1, 1, 0, 5000, "Cola", "ads"),
    (2, 1, 5000, 10000, "Match", "show"),
    (3, 2, 0, 3200, "Soap", "ads"),
    (4, 2, 3200, 7000, "Cola", "ads"),
    (5, 99, 0, 9000, "Cars", "ads"),
    (6, 2, 5500, 6500, "Promo", "show"),
]

# (number, family_group, client_type); None means the subscriber has no such cell.
SUBSCRIBERS = [
    (1, "family", "basic"),
    (2, "family", "premium"),
    (3, None, "basic"),
    (4, "single", "premium"),
    (5, "single", "basic"),
]


def event_line(box_id: int, power: str, channel: str, offset: int) -> str:
    record: dict[str, object] = {"box_id": box_id}
    if power:
        record["power"] = power
    if channel:
        record["channel"] = int(channel)
    record["timestamp"] = T0 + offset
    return json.dumps(record, separators=(",", ":"))


def log_frame(spark: SparkSession, copies: int = 1) -> DataFrame:
    rows = [
        (FILE, line_no, RECEIVED, event_line(box, power, channel, offset))
        for line_no, box, power, channel, offset in EVENTS
    ]
    return spark.createDataFrame(rows * copies, STB_LOG_SCHEMA)


def channels_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CHANNELS, CHANNEL_SCHEMA)


def slots_frame(spark: SparkSession) -> DataFrame:
    rows = [
        (row, (T0 + start) * 1000, (T0 + end) * 1000, channel, title, kind, None, None)
        for row, channel, start, end, title, kind in SLOTS
    ]
    return spark.createDataFrame(rows, SLOT_SCHEMA)


def cells_frame(spark: SparkSession) -> DataFrame:
    rows = []
    for number, group, kind in SUBSCRIBERS:
        if group is not None:
            rows.append((str(number), "info", "family_group", 10, "old-" + group))
            rows.append((str(number), "info", "family_group", 20, group))
        if kind is not None:
            rows.append((str(number), "info", "client_type", 20, kind))
        rows.append((str(number), "billing", "plan_code", 20, "P1"))
    return spark.createDataFrame(rows, CELL_SCHEMA)
