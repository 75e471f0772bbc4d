"""The run-all entry point over the hand-checked fixture, read back as text."""

import os
from pathlib import Path

import pytest
from pyspark.sql.utils import AnalysisException

from tests import fixtures as fx
from zapline.plans import reach, reports
from zapline.plans.reports import RESULT_FOLDERS, run_all
from zapline.session import checkpoint_dir
from zapline.sources.tables import read_text_log


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("reports")
    tables = os.path.join(base, "tables")
    fx.log_frame(spark, copies=2).write.parquet(os.path.join(tables, "stb_log.parquet"))
    fx.channels_frame(spark).write.parquet(os.path.join(tables, "channel_info.parquet"))
    fx.slots_frame(spark).write.parquet(os.path.join(tables, "day_part_slots.parquet"))
    fx.cells_frame(spark).write.parquet(os.path.join(tables, "subscriber_cells.parquet"))
    results, work = os.path.join(base, "results"), os.path.join(base, "work")
    return tables, results, work, run_all(spark, tables, results, work)


def lines(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_every_report_has_its_folder(written):
    _, results, _, paths = written
    assert set(paths) == set(RESULT_FOLDERS)
    assert all(os.path.isdir(os.path.join(results, RESULT_FOLDERS[name])) for name in paths)


def test_report_text(spark, written):
    _, _, _, paths = written
    assert lines(spark, paths["ads_per_channel"]) == ["One\t1", "Two\t2"]
    assert lines(spark, paths["top_channels"]) == ["1\tTwo\t3", "2\tOne\t2", "3\tFive\t1", "4\tFour\t1", "5\tSix\t1", "6\tThree\t1"]
    assert lines(spark, paths["worst_ads"]) == ["1\tCola\t3", "2\tMatch\t2", "3\tCars\t1", "4\tPromo\t1", "5\tSoap\t1"]
    assert "7\t\t1" in lines(spark, paths["top_categories"])
    assert "\t2013-06-02\t0" in lines(spark, paths["avg_duration_by_category"])


def test_work_tables_hold_each_line_once(spark, written):
    _, _, work, _ = written
    assert spark.read.parquet(os.path.join(work, "events")).count() == len(fx.EVENTS)
    assert spark.read.parquet(os.path.join(work, "quarantine")).count() == 0


def test_second_run_refuses_existing_results(spark, written, tmp_path):
    tables, results, _, _ = written
    with pytest.raises(AnalysisException):
        run_all(spark, tables, results, str(tmp_path / "work2"))


@pytest.mark.parametrize("report", list(reports.RESULT_FOLDERS))
def test_each_report_is_stored_alone_from_a_plain_text_log(spark, data_root, tmp_path, report):
    folder = os.path.join(data_root, "sf0.001")
    log = spark.read.parquet(f"{folder}/stb_log.parquet")
    log.dropDuplicates(["source_file", "line_no"]).selectExpr("coalesce(line, '')").write.text(str(tmp_path / "log"))
    text_log = read_text_log(spark, str(tmp_path / "log"))
    path = reports.store_report(spark, reports.RESULT_FOLDERS[report], text_log, folder, str(tmp_path / "results"))
    assert path.endswith("results/" + reports.RESULT_FOLDERS[report])
    assert spark.read.text(path).count() > 0
    if report == "top_channels":
        want = [f"{r.name or ''}\t{r.viewers}" for r in reach.run_top_channels(spark, folder).collect()]
        assert sorted(r.value for r in spark.read.text(path).collect()) == sorted(want)
        with pytest.raises(AnalysisException):
            reports.store_report(spark, report, text_log, folder, str(tmp_path / "results"))


def test_published_reports_are_stored_and_returned(spark, written, tmp_path):
    tables, *_ = written
    report = reach.run_top_channels(spark, tables)
    rows = reports.publish(report, "top_channels", str(tmp_path / "results"))
    assert rows.orderBy("rank").collect() == report.orderBy("rank").collect()
    assert lines(spark, str(tmp_path / "results" / "top10channels")) == sorted(f"{r.name}\t{r.viewers}" for r in rows.collect())


@pytest.mark.parametrize("name", list(RESULT_FOLDERS))
def test_each_report_leaves_its_results_folder(spark, written, monkeypatch, tmp_path, name):
    monkeypatch.setattr(reports, "scratch_dir", lambda spark, kind: str(tmp_path / kind))
    rows = getattr(reports, f"run_{name}")(spark, written[0])
    assert spark.read.text(str(tmp_path / "results" / RESULT_FOLDERS[name])).count() == rows.count() > 0


def test_run_all_stores_events_once(spark, written, tmp_path):
    shared = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(shared.glob("events-*"))
    run_all(spark, written[0], str(tmp_path / "results"), str(tmp_path / "work"))
    assert set(shared.glob("events-*")) == before
