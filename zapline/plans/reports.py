"""Run the eight classic reports and store each as tab-separated text.

The log is parsed once into an event table, the intervals are written once
as an interval table, and every report reads those tables, so the raw lines
are not parsed eight times.  Each report lands in its own new folder under
the results folder; an existing folder makes the run fail rather than mix
old and new rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ingest import accepted_events
from ..operators.viewing import channel_exits, viewing_intervals
from ..session import scratch_dir, stored
from ..sources.tables import TableFolder
from ..sources.text_sink import write_tsv
from . import duration, reach, schedule
from .ingest import write_ingest

WRITE_REPORT_TSV_SQL = """
SELECT coalesce(c.name, '') || chr(9) || CAST(a.hits AS VARCHAR) AS line FROM (
  SELECT channel_number, count(channel_number) AS hits FROM day_part_slots WHERE type = 'ads' GROUP BY channel_number) a
JOIN channel_info c ON a.channel_number = c.number
"""

# Results folder of each report.
RESULT_FOLDERS = {
    "ads_per_channel": "ads_per_channel",
    "audience_per_family_group": "audience_per_fg",
    "audience_per_client_type": "audience_per_type",
    "top_channels": "top10channels",
    "top_categories": "top10categories",
    "avg_duration_by_channel": "avg_duration_by_channel",
    "avg_duration_by_category": "avg_duration_by_cat",
    "worst_ads": "worst_ads",
}


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def classic_reports(
    events: DataFrame, intervals: Callable[[], DataFrame], t: TableFolder
) -> dict[str, Callable[[], DataFrame]]:
    """How to build each report; ``intervals`` is called only by reports that need them."""
    channels, slots, cells = t.channels(), t.slots(), t.cells()
    return {
        "ads_per_channel": lambda: schedule.ads_per_channel(slots, channels),
        "audience_per_family_group": lambda: reach.audience_per_family_group(events, cells),
        "audience_per_client_type": lambda: reach.audience_per_client_type(events, cells),
        "top_channels": lambda: reach.top_channels(events, channels),
        "top_categories": lambda: reach.top_categories(events, channels),
        "avg_duration_by_channel": lambda: duration.avg_duration_by_channel(intervals(), channels).drop("number"),
        "avg_duration_by_category": lambda: duration.avg_duration_by_category(intervals(), channels),
        "worst_ads": lambda: schedule.worst_titles(schedule.exits_in_slots(channel_exits(intervals()), slots)),
    }


def store_report(spark: SparkSession, report: str, log: DataFrame, tables_folder: str, results_folder: str) -> str:
    """Build one report from a log and store it in its results folder, whose path is returned.

    ``report`` is the name of the report or of its results folder.  The log may
    come from ``read_text_log``.  Ranks are not stored.  An existing results
    folder makes the job fail.
    """
    names = {folder: name for name, folder in RESULT_FOLDERS.items()} | {name: name for name in RESULT_FOLDERS}
    if report not in names:
        raise ValueError(f"unknown report {report!r}; known are {', '.join(RESULT_FOLDERS.values())}")
    name = names[report]
    events = accepted_events(log, dedupe=False)
    build = classic_reports(events, lambda: viewing_intervals(events), TableFolder(spark, tables_folder))[name]
    path = _join(results_folder, RESULT_FOLDERS[name])
    write_tsv(build().drop("rank"), path)
    return path


def run_all(spark: SparkSession, tables_folder: str, results_folder: str, work_folder: str) -> dict[str, str]:
    """Ingest once, write the interval table, then store the eight reports.

    Returns the folder of each report.  ``work_folder`` receives the event,
    quarantine and interval tables, which later jobs may reuse.
    """
    t = TableFolder(spark, tables_folder)
    events_path, quarantine_path = _join(work_folder, "events"), _join(work_folder, "quarantine")
    write_ingest(t.log(), events_path, quarantine_path)
    events = spark.read.parquet(events_path)
    intervals_path = _join(work_folder, "intervals")
    viewing_intervals(events, copies=False).write.mode("errorifexists").parquet(intervals_path)
    intervals = spark.read.parquet(intervals_path)
    written = {}
    for name, build in classic_reports(events, lambda: intervals, t).items():
        path = _join(results_folder, RESULT_FOLDERS[name])
        write_tsv(build(), path)
        written[name] = path
    return written


def publish(report: DataFrame, name: str, results_folder: str) -> DataFrame:
    """Store a finished report as text in its folder under ``results_folder``, and return its rows.

    The report is computed once; ranks are not part of the text.
    """
    rows = stored(report, name)
    write_tsv(rows.drop("rank"), _join(results_folder, RESULT_FOLDERS[name]))
    return rows


def run_ads_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    return publish(schedule.run_ads_per_channel(spark, folder), "ads_per_channel", scratch_dir(spark, "results"))


def run_audience_per_family_group(spark: SparkSession, folder: str) -> DataFrame:
    return publish(reach.run_audience_per_family_group(spark, folder), "audience_per_family_group", scratch_dir(spark, "results"))


def run_audience_per_client_type(spark: SparkSession, folder: str) -> DataFrame:
    return publish(reach.run_audience_per_client_type(spark, folder), "audience_per_client_type", scratch_dir(spark, "results"))


def run_top_channels(spark: SparkSession, folder: str) -> DataFrame:
    return publish(reach.run_top_channels(spark, folder), "top_channels", scratch_dir(spark, "results"))


def run_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return publish(reach.run_top_categories(spark, folder), "top_categories", scratch_dir(spark, "results"))


def run_avg_duration_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return publish(duration.run_avg_duration_by_channel(spark, folder), "avg_duration_by_channel", scratch_dir(spark, "results"))


def run_avg_duration_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return publish(duration.run_avg_duration_by_category(spark, folder), "avg_duration_by_category", scratch_dir(spark, "results"))


def run_worst_ads(spark: SparkSession, folder: str) -> DataFrame:
    return publish(schedule.run_worst_ads(spark, folder), "worst_ads", scratch_dir(spark, "results"))


def run_run_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Runs every report into a fresh folder and lists (report, folder, lines) read back."""
    base = scratch_dir(spark, "reports")
    written = run_all(spark, folder, _join(base, "results"), _join(base, "work"))
    parts = [
        spark.read.text(path).agg(F.count(F.lit(1)).alias("lines")).select(
            F.lit(name).alias("report"), F.lit(path).alias("folder"), "lines"
        )
        for name, path in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_write_report_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ads_per_channel as text in a new folder and returns its lines."""
    t = TableFolder(spark, folder)
    target = _join(scratch_dir(spark, "tsv"), RESULT_FOLDERS["ads_per_channel"])
    write_tsv(schedule.ads_per_channel(t.slots(), t.channels()), target)
    return spark.read.text(target).withColumnRenamed("value", "line")


