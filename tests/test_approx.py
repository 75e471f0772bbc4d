"""Estimates against exact answers computed by DuckDB over the same tables."""

import collections
import datetime
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from zapline.plans import duration, reach, summaries
from zapline.plans.sql import CLASSIFIED_LINES_CTE, INTERVALS_CTE, with_ctes

TABLES = ["stb_log", "channel_info", "day_part_slots", "subscriber_cells"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


def within(est, exact, rel=0.03):
    return abs(est - exact) <= rel * exact


def test_channel_estimates(spark, folder, duck):
    exact = dict(duck.execute(f"SELECT number, viewers FROM ({reach.CHANNEL_REACH_SQL})").fetchall())
    got = {r.number: r.viewers_est for r in reach.run_approx_channel_reach(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(within(got[k], exact[k]) for k in exact)


def test_category_estimates(spark, folder, duck):
    exact = dict(duck.execute(f"SELECT category, viewers FROM ({reach.CATEGORY_REACH_SQL})").fetchall())
    got = {r.category: r.viewers_est for r in reach.run_approx_category_reach(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(within(got[k], exact[k]) for k in exact)


def test_segment_day_estimates(spark, folder, duck):
    sql = with_ctes(
        CLASSIFIED_LINES_CTE,
        body="""SELECT g.family_group, strftime(make_timestamp((t."timestamp" // 86400000) * 86400000000), '%Y-%m-%d') AS date,
  count(DISTINCT t.box_id) AS boxes
FROM tunes t JOIN (
  SELECT try_cast(row_key AS BIGINT) AS number, arg_max(value, version) AS family_group
  FROM subscriber_cells WHERE family = 'info' AND qualifier = 'family_group' GROUP BY row_key) g ON t.box_id = g.number
GROUP BY 1, 2""",
    )
    exact = {(g, d): n for g, d, n in duck.execute(sql).fetchall()}
    got = {(r.family_group, r.date): r.boxes_est for r in reach.run_approx_daily_reach_by_segment(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(within(got[k], exact[k]) for k in exact)


def test_approx_quantiles_are_near_ranks(spark, folder, duck):
    sql = with_ctes(
        CLASSIFIED_LINES_CTE,
        INTERVALS_CTE,
        body="SELECT channel_number, list(duration_ms ORDER BY duration_ms) FROM intervals "
        "WHERE channel_number IN (SELECT number FROM channel_info) GROUP BY 1",
    )
    values = dict(duck.execute(sql).fetchall())
    for r in duration.run_approx_duration_quantiles(spark, folder).collect():
        ordered = values[r.number]
        n = len(ordered)
        assert r.n == n
        slack = math.ceil(0.01 * n)
        for q, got in ((0.5, r.p50_ms), (0.9, r.p90_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_cumulative_reach_from_stored_summaries(spark, folder, duck):
    first_tunes = with_ctes(
        CLASSIFIED_LINES_CTE,
        """segments AS (
  SELECT try_cast(row_key AS BIGINT) AS box_id, arg_max(value, version) AS family_group
  FROM subscriber_cells WHERE family = 'info' AND qualifier = 'family_group' GROUP BY row_key
)""",
        body="""SELECT family_group, channel_number, box_id, min("timestamp" // 86400000)
FROM tunes JOIN segments USING (box_id)
WHERE channel_number IN (SELECT number FROM channel_info) AND "timestamp" BETWEEN 1709510400000 AND 1711929599999
GROUP BY ALL""",
    )
    exact = collections.Counter()
    for group, number, _, day in duck.execute(first_tunes).fetchall():
        for later in range(day, 19_813 + 1):
            exact[group, number, str(datetime.date(1970, 1, 1) + datetime.timedelta(days=later))] += 1
    rows = summaries.run_cumulative_reach(spark, folder).collect()
    got = {(r.family_group, r.number, r.date): r.boxes_est for r in rows}
    assert len(rows) == len(got) and set(got) == set(exact) and got
    assert all(within(got[k], exact[k], 0.05) for k in exact)


def test_summaries_combine_over_any_columns(spark):
    # Made-up sketches: 3,000 boxes a day, of which half were there the day before.
    boxes = spark.range(6000).selectExpr("id AS box", "explode(sequence(int(id div 1500), int(id div 1500) + 1)) AS day")
    daily = boxes.groupBy("day").agg(F.hll_sketch_agg("box", summaries.SKETCH_BITS).alias("boxes"))
    (total,) = summaries.combined_reach(daily, []).collect()
    assert within(total.boxes_est, 6000)
    per_day = {r.day: r.boxes_est for r in summaries.combined_reach(daily, ["day"]).collect()}
    assert within(per_day[0], 1500) and within(per_day[2], 3000) and len(per_day) == 5
