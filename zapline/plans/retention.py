"""Keeping subscribers: who has stopped watching, and which channels a box may like."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import MS_PER_DAY
from ..operators.coview import shared_boxes
from ..operators.viewing import tune_events
from ..session import stored
from ..sources.cells import load_subscribers
from .base import events_at, known_tunes, tables
from .ingest import LOAD_SUBSCRIBERS_SQL
from .sql import CLASSIFIED_LINES_CTE, with_ctes

# 2024-04-01 00:00 UTC.
AS_OF_MS = 1_711_929_600_000
SILENT_DAYS = 7

LAPSED_SUBSCRIBERS_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    f"subscribers AS ({LOAD_SUBSCRIBERS_SQL})",
    f"""last_tunes AS (
  SELECT box_id, max("timestamp") AS last_tune_ms FROM tunes WHERE "timestamp" < {AS_OF_MS} GROUP BY box_id
)""",
    body=f"""SELECT s.number, s.family_group, s.client_type, t.last_tune_ms
FROM subscribers s LEFT JOIN last_tunes t ON s.number = t.box_id
WHERE s.number IS NOT NULL AND (t.last_tune_ms IS NULL OR t.last_tune_ms < {AS_OF_MS - SILENT_DAYS * MS_PER_DAY})""",
)
RECOMMEND_CHANNELS_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    """tuned AS (
  SELECT DISTINCT box_id, channel_number AS number FROM tunes WHERE channel_number IN (SELECT number FROM channel_info)
),
viewers AS (SELECT number, count(*) AS n FROM tuned GROUP BY number),
shared AS (
  SELECT a.number AS a, b.number AS b, count(*) AS n FROM tuned a JOIN tuned b ON a.box_id = b.box_id AND a.number <> b.number
  GROUP BY 1, 2
),
likeness AS (
  SELECT s.a, s.b, s.n / sqrt(x.n * y.n) AS likeness FROM shared s JOIN viewers x ON s.a = x.number JOIN viewers y ON s.b = y.number
),
scores AS (
  SELECT t.box_id, l.b AS number, round(sum(l.likeness), 9) AS score FROM tuned t JOIN likeness l ON t.number = l.a
  WHERE (t.box_id, l.b) NOT IN (SELECT (box_id, number) FROM tuned) GROUP BY 1, 2
)""",
    body="""SELECT box_id, rank, number, score FROM (
  SELECT *, row_number() OVER (PARTITION BY box_id ORDER BY score DESC, number)::INTEGER AS rank FROM scores WHERE score > 0)
WHERE rank <= 5""",
)


def lapsed_subscribers(events: DataFrame, cells: DataFrame, as_of_ms: int = AS_OF_MS, silent_days: int = SILENT_DAYS) -> DataFrame:
    """(number, family_group, client_type, last_tune_ms) of subscribers who tuned nothing in the days before ``as_of_ms``.

    Events from then on are ignored, so a box whose clock runs ahead hides nobody.
    """
    tunes = tune_events(events).where(F.col("timestamp") < as_of_ms)
    last = tunes.groupBy("box_id").agg(F.max("timestamp").alias("last_tune_ms"))
    people = load_subscribers(cells).where(F.col("number").isNotNull())
    joined = people.join(last, people["number"] == last["box_id"], "left")
    silent = F.col("last_tune_ms").isNull() | (F.col("last_tune_ms") < as_of_ms - silent_days * MS_PER_DAY)
    return joined.where(silent).select("number", "family_group", "client_type", "last_tune_ms")


def recommend_channels(events: DataFrame, channels: DataFrame, k: int = 5) -> DataFrame:
    """(box_id, rank, number, score): the ``k`` channels each box has not tuned that are most like those it has.

    Two channels are alike by the cosine of their audiences.  The table of
    likenesses has a row for each channel pair, so its size is bounded by the
    channel table; every task multiplies its boxes' channel sets with it.
    """
    tuned = stored(known_tunes(events, channels).groupBy("box_id").agg(F.collect_set("number").alias("channels")), "tuned-channels")
    pairs = tuned.select("box_id", F.explode("channels").alias("number"))
    viewers = {r.number: r["count"] for r in pairs.groupBy("number").count().collect()}
    numbers = np.array(sorted(viewers), np.int64)
    likeness = np.zeros((len(numbers), len(numbers)))
    for a, b, shared in shared_boxes(pairs).collect():
        i, j = np.searchsorted(numbers, (a, b))
        likeness[i, j] = likeness[j, i] = shared / np.sqrt(viewers[a] * viewers[b])

    def suggest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            own = np.zeros((len(batch), len(numbers)))
            places = np.repeat(np.arange(len(batch)), batch["channels"].map(len)), np.searchsorted(numbers, np.concatenate(batch["channels"]))
            own[places] = 1
            scores = np.round(own @ likeness, 9)
            scores[places] = 0
            # Columns are in the order of channel numbers, which a stable sort keeps for ties.
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            kept = np.take_along_axis(scores, best, axis=1)
            box, rank = np.nonzero(kept > 0)
            yield pd.DataFrame({
                "box_id": batch["box_id"].to_numpy()[box], "rank": rank + 1, "number": numbers[best[box, rank]], "score": kept[box, rank],
            })

    return tuned.mapInPandas(suggest, "box_id long, rank int, number long, score double")


def run_lapsed_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return lapsed_subscribers(events_at(spark, folder, dedupe=False), tables(spark, folder).cells())


def run_recommend_channels(spark: SparkSession, folder: str) -> DataFrame:
    return recommend_channels(events_at(spark, folder, dedupe=False), tables(spark, folder).channels())
