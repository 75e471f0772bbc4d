"""Line parsing: accepted shapes, rejection reasons, field extraction, the sink."""

import datetime
import os

import pytest
from pyspark.sql.utils import AnalysisException

from zapline.operators.ingest import accepted_events, classify_lines, extract_fields, rejected_lines
from zapline.sources.tables import STB_LOG_SCHEMA
from zapline.sources.text_sink import write_tsv

# Made-up log lines in the dialects and faults boxes send:
# (line, expected (box_id, power, channel, timestamp) or rejection reason)
CASES = [
    ('{"box_id":1,"channel":7,"timestamp":10}', (1, "", "7", 10)),
    ('{"box_id":1,"power":"on","timestamp":10}', (1, "on", "", 10)),
    ("{box_id:1,channel:7,timestamp:10}", (1, "", "7", 10)),
    ("{box_id:1,power:on,timestamp:10}", "malformed"),
    ('{"box_id": 1, "channel": 7, "timestamp": 10}', (1, "", "7", 10)),
    ('{"box_id":1,"channel":"7","timestamp":10}', (1, "", "7", 10)),
    ('{"box_id":1,"channel":"","timestamp":10}', (1, "", "", 10)),
    ('{"box_id":1,"channel":null,"timestamp":10}', (1, "", "", 10)),
    ('{"box_id":1,"channel":07,"timestamp":10}', (1, "", "7", 10)),
    ('{"box_id":1,"channel":"007","timestamp":10}', (1, "", "7", 10)),
    ('{"box_id":1,"channel":"000","timestamp":10}', (1, "", "0", 10)),
    ('{"box_id":1,"old_channel":3,"channel":7,"timestamp":10}', (1, "", "7", 10)),
    ('{"box_id":1,"power":"a:b","timestamp":10}', (1, "a:b", "", 10)),
    ('{"box_id":1,"power":"Off","timestamp":10}', (1, "Off", "", 10)),
    ('{"box_id":1,"channel":7,"timestamp":10}\r', (1, "", "7", 10)),
    ('  {"timestamp":10,"channel":"7","box_id":1}  ', (1, "", "7", 10)),
    ('{"box_id":1,"channel":7}', "missing_timestamp"),
    ('{"box_id":null,"channel":7,"timestamp":10}', "missing_box_id"),
    ('{"channel":7,"timestamp":10}', "missing_box_id"),
    ('{"box_id":"x9","channel":7,"timestamp":10}', "bad_box_id"),
    ('{"box_id":"12","channel":7,"timestamp":10}', "bad_box_id"),
    ('{"box_id":1.5,"channel":7,"timestamp":10}', "bad_box_id"),
    ('{"box_id":99999999999999999999,"channel":7,"timestamp":10}', "bad_box_id"),
    ('{"box_id":1,"channel":7,"timestamp":"10"}', "bad_timestamp"),
    ('{"box_id":1,"channel":"7a","timestamp":10}', "bad_channel"),
    ('{"box_id":1,"channel":7.5,"timestamp":10}', "bad_channel"),
    ('{"box_id":1,"power":5,"timestamp":10}', "bad_power"),
    ('{"box_id":1,"channel":,"timestamp":10}', "malformed"),
    ('{"box_id":1,"channel":7,"timestamp":10} tail', "malformed"),
    ('{"box_id', "malformed"),
    ("[1,2]", "malformed"),
    ("", "empty_line"),
    ("   ", "empty_line"),
    (None, "null_line"),
]

RECEIVED = datetime.datetime(2024, 3, 4, 1, 0, 0)


def make_log(spark, lines, copies=1):
    rows = [("landing/test.jsonl", i + 1, RECEIVED, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows * copies, STB_LOG_SCHEMA)


def test_line_cases(spark):
    log = make_log(spark, [c[0] for c in CASES])
    got = {r.line_no: r for r in classify_lines(log).collect()}
    for i, (line, want) in enumerate(CASES, start=1):
        row = got[i]
        if isinstance(want, str):
            assert row.reason == want, line
        else:
            assert row.reason is None, line
            assert (row.box_id, row.power, row.channel, row.timestamp) == want, line


def test_accepted_and_rejected_partition_the_lines(spark):
    log = make_log(spark, [c[0] for c in CASES], copies=3)
    accepted = accepted_events(log)
    rejected = rejected_lines(log)
    keys_a = {(r.source_file, r.line_no) for r in accepted.collect()}
    keys_r = {(r.source_file, r.line_no) for r in rejected.collect()}
    assert accepted.count() == len(keys_a) and rejected.count() == len(keys_r)
    assert not keys_a & keys_r
    assert len(keys_a | keys_r) == len(CASES)


def test_extract_fields_keeps_text(spark):
    log = make_log(
        spark,
        [
            '{"box_id":"x9","power":"on","timestamp":-10}',
            '{"box_id":7,"channel":007,"timestamp":10}',
            '{"box_id":7,"channel":null}',
            '{"box_id":7,"power":null,"timestamp":3}',
        ],
    )
    got = {r.line_no: r for r in extract_fields(log).collect()}
    assert (got[1].box_id, got[1].power, got[1].channel, got[1].timestamp) == ("x9", "on", "", "-10")
    assert (got[2].box_id, got[2].channel) == ("7", "7")
    assert 3 not in got
    assert got[4].power == ""


def test_tsv_sink_refuses_existing_folder(spark, tmp_path):
    df = spark.createDataFrame([("a b", 1), (None, 2)], "name string, hits long")
    target = os.path.join(tmp_path, "report")
    write_tsv(df, target)
    lines = sorted(r.value for r in spark.read.text(target).collect())
    assert lines == ["\t2", "a b\t1"]
    with pytest.raises(AnalysisException):
        write_tsv(df, target)


def test_extract_fields_with_other_names(spark):
    log = make_log(spark, ['{"box_id":1,"fw":"2.1","rssi":-80,"timestamp":5}', '{"box_id":2,"timestamp":6}'])
    got = {r.line_no: (r.box_id, r.fw, r.rssi) for r in extract_fields(log, ("box_id", "timestamp"), {"fw": "?", "rssi": "0"}).collect()}
    assert got == {1: ("1", "2.1", "-80"), 2: ("2", "?", "0")}


@pytest.mark.parametrize(
    "line",
    [
        '{"box_id":1,"timestamp":2} {"box_id":3,"timestamp":4}',
        '{"box_id":1,"timestamp":2}{"box_id":3,"timestamp":4}',
        '{"box_id":1,"timestamp":2},{"box_id":3,"timestamp":4}',
        '{"box_id":1,"timestamp":2}],[{"box_id":3,"timestamp":4}',
        "{'box_id':1,'timestamp':2}",
        '{"box_id":1,"timestamp":2,"rssi":NaN}',
    ],
)
def test_lines_that_are_not_one_object_are_malformed(spark, line):
    log = spark.createDataFrame([("f", 1, None, line)], STB_LOG_SCHEMA)
    assert [r.reason for r in rejected_lines(log).collect()] == ["malformed"]
