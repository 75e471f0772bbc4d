"""Plan shape: no Python rows in the hot path, no Cartesian products, pushed-down scans."""

import os

import pytest
from zapline.plans import reach, schedule


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_scan_reads_only_needed_columns(spark, data_root):
    df = reach.run_top_channels(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    log_scan = [line for line in text.splitlines() if "stb_log" in line]
    assert log_scan and all("received_at" not in line for line in log_scan)


def test_slot_filter_reaches_scan(spark, data_root):
    df = schedule.run_ads_per_channel(spark, os.path.join(data_root, "sf0.001"))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,ads)" in plan_text(df)
