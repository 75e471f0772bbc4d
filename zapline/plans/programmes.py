"""How programmes hold, win and lose their audience, and which slot each moment of viewing belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefmt import MS_PER_MINUTE, US_PER_MS
from ..operators.rangejoin import spans_over_slots, valid_slots
from ..session import stored
from .base import intervals_at, tables
from .schedule import interval_slot_watches
from .sql import CLASSIFIED_LINES_CTE, INTERVALS_CTE, with_ctes

US_PER_MINUTE = MS_PER_MINUTE * US_PER_MS
# Viewing spans are looked up per box here, and a box has few at a time, so wide steps between grids cost little.
BOX_GROWTH = 64

_AIRINGS = """airings AS (
  SELECT min(row) AS row, title, channel_number, start_timestamp AS s, end_timestamp AS e FROM day_part_slots
  WHERE type IS DISTINCT FROM 'ads' AND channel_number IS NOT NULL AND end_timestamp > start_timestamp
  GROUP BY title, channel_number, start_timestamp, end_timestamp
),
spans AS (
  SELECT box_id, channel_number AS c, start_ms * 1000 AS b, (start_ms + duration_ms) * 1000 AS f
  FROM intervals WHERE channel_number IS NOT NULL AND duration_ms > 0
)"""
PROGRAMME_STAY_CURVES_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    _AIRINGS,
    """stays AS (
  SELECT title, least(f, e) - greatest(b, s) AS len, f < e AS leaves
  FROM airings JOIN spans ON c = channel_number AND b < e AND f > s
),
steps AS (
  SELECT title, len, sum(leaves::INT) AS gone,
    sum(count(*)) OVER (PARTITION BY title ORDER BY len DESC) AS still
  FROM stays GROUP BY title, len
)""",
    body="""SELECT m.title, m.minute, m.leavings, product(1 - s.gone / s.still) AS staying
FROM (SELECT title, ((len + 59999999) // 60000000)::BIGINT AS minute, sum(gone)::BIGINT AS leavings
      FROM steps WHERE gone > 0 GROUP BY ALL) m
JOIN steps s ON s.title IS NOT DISTINCT FROM m.title AND s.len <= m.minute * 60000000
GROUP BY m.title, m.minute, m.leavings""",
)
AUDIENCE_FLOW_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    _AIRINGS,
    """ordered AS (
  SELECT *, lag(row) OVER w AS prev, lag(s) OVER w AS ps, lag(e) OVER w AS pe
  FROM airings WINDOW w AS (PARTITION BY channel_number ORDER BY s, e, row)
),
watched AS (SELECT DISTINCT row, box_id FROM airings JOIN spans ON c = channel_number AND b < e AND f > s),
now AS (
  SELECT o.row, w.box_id, p.box_id IS NOT NULL AS kept,
    EXISTS (SELECT 1 FROM spans x WHERE x.box_id = w.box_id AND x.c <> o.channel_number AND x.b < o.pe AND x.f > o.ps) AS away
  FROM ordered o JOIN watched w ON w.row = o.row LEFT JOIN watched p ON p.row = o.prev AND p.box_id = w.box_id
),
sizes AS (SELECT row, count(*) AS n FROM watched GROUP BY row)""",
    body="""SELECT o.row, o.channel_number, o.title, o.prev AS previous_row, count(n.box_id) AS viewers,
  count(*) FILTER (WHERE n.kept) AS kept, count(*) FILTER (WHERE NOT n.kept AND n.away) AS won,
  count(*) FILTER (WHERE NOT n.kept AND NOT n.away) AS joined,
  coalesce(any_value(z.n), 0) - count(*) FILTER (WHERE n.kept) AS lost
FROM ordered o LEFT JOIN now n ON n.row = o.row LEFT JOIN sizes z ON z.row = o.prev
WHERE o.prev IS NOT NULL GROUP BY o.row, o.channel_number, o.title, o.prev""",
)
VIEWING_BY_BOX_AND_TITLE_SQL = with_ctes(
    CLASSIFIED_LINES_CTE,
    INTERVALS_CTE,
    _AIRINGS,
    """slots AS (
  SELECT row, title, type, channel_number AS c, start_timestamp AS s, end_timestamp AS e
  FROM day_part_slots WHERE channel_number IS NOT NULL AND end_timestamp > start_timestamp
),
edges AS (SELECT c, s AS t FROM slots UNION SELECT c, e FROM slots),
pieces AS (SELECT c, t AS b, lead(t) OVER (PARTITION BY c ORDER BY t) AS f FROM edges),
on_air AS (
  SELECT DISTINCT ON (p.c, p.b) p.c, p.b, p.f, s.row, s.title, s.type
  FROM pieces p JOIN slots s ON s.c = p.c AND s.s <= p.b AND s.e >= p.f
  ORDER BY p.c, p.b, s.s DESC, s.e, s.row
)""",
    body="""SELECT box_id, title, type, sum(least(v.f, a.f) - greatest(v.b, a.b))::BIGINT AS viewing_us, count(DISTINCT row) AS airings
FROM spans v JOIN on_air a ON v.c = a.c AND v.b < a.f AND v.f > a.b GROUP BY box_id, title, type""",
)


def programme_airings(slots: DataFrame) -> DataFrame:
    """(row, title, channel_number, start_timestamp, end_timestamp) of everything on air but adverts; slots sent twice are one."""
    shows = valid_slots(slots).where(~F.col("type").eqNullSafe("ads"))
    return shows.groupBy("title", "channel_number", "start_timestamp", "end_timestamp").agg(F.min("row").alias("row"))


def viewing_spans(intervals: DataFrame) -> DataFrame:
    """(box_id, span_channel, span_start, span_end) in microseconds, for intervals on a numbered channel."""
    end_ms = F.try_add(F.col("start_ms"), F.col("duration_ms"))
    return intervals.where(F.col("channel_number").isNotNull()).select(
        "box_id",
        F.col("channel_number").alias("span_channel"),
        F.try_multiply(F.col("start_ms"), F.lit(US_PER_MS)).alias("span_start"),
        F.try_multiply(end_ms, F.lit(US_PER_MS)).alias("span_end"),
    )


def _viewed_us():
    return F.least("span_end", "end_timestamp") - F.greatest("span_start", "start_timestamp")


def programme_stay_curves(intervals: DataFrame, slots: DataFrame) -> DataFrame:
    """(title, minute, leavings, staying): the part of a title's viewers still there after each minute.

    An airing that ends before its viewer leaves says only that the viewer stayed
    at least so long.  The product-limit estimate uses such stays as long as they
    last: at every length at which somebody left, the staying part shrinks by those
    who left among those whose stay was no shorter.

    Stays are counted per title and length first.  Sums then run inside a minute,
    and over the minutes of a title, so a title that everybody watches is not
    put in order by one task.
    """
    stays = spans_over_slots(viewing_spans(intervals), programme_airings(slots), "span_start", "span_end", "span_channel")
    counts = stays.groupBy("title", _viewed_us().alias("length")).agg(
        F.count(F.lit(1)).alias("stays"), F.count_if(F.col("span_end") < F.col("end_timestamp")).alias("gone")
    )
    minute = F.call_function("div", F.col("length") + (US_PER_MINUTE - 1), F.lit(US_PER_MINUTE))
    counts = counts.withColumn("minute", minute)

    longer = Window.partitionBy("title").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = counts.groupBy("title", "minute").agg(F.sum("stays").alias("stays"))
    later = minutes.select(
        F.col("title").alias("_title"), F.col("minute").alias("_minute"), F.coalesce(F.sum("stays").over(longer), F.lit(0)).alias("later")
    )
    within = Window.partitionBy("title", "minute").orderBy(F.desc("length"))
    same_minute = F.col("title").eqNullSafe(F.col("_title")) & (F.col("minute") == F.col("_minute"))
    steps = counts.withColumn("open", F.sum("stays").over(within)).join(later, same_minute)
    stay = 1 - F.col("gone") / (F.col("open") + F.col("later"))
    # A product of many factors is the sum of their logarithms; a factor of 0, when the last viewers leave, has none.
    factors = steps.where(F.col("gone") > 0).groupBy("title", "minute").agg(
        F.sum("gone").alias("leavings"), F.sum(F.when(stay > 0, F.ln(stay))).alias("log_stay"), F.min(stay).alias("least")
    )
    so_far = Window.partitionBy("title").orderBy("minute")
    staying = F.when(F.min("least").over(so_far) > 0, F.exp(F.sum("log_stay").over(so_far))).otherwise(F.lit(0.0))
    return factors.select("title", "minute", "leavings", staying.alias("staying"))


def audience_flow(intervals: DataFrame, slots: DataFrame) -> DataFrame:
    """(row, channel_number, title, previous_row, viewers, kept, won, joined, lost) per airing with one before it.

    ``kept`` boxes also watched the channel's previous airing, ``won`` ones watched
    another channel in its time, and ``joined`` ones watched nothing then.  ``lost``
    ones watched the previous airing only.
    """
    order = Window.partitionBy("channel_number").orderBy("start_timestamp", "end_timestamp", "row")
    airings = programme_airings(slots)
    # Read for the audiences and again for what new viewers watched before.
    intervals = stored(intervals.select("box_id", "channel_number", "start_ms", "duration_ms"), "intervals")
    before = F.struct("row", "start_timestamp", "end_timestamp")
    linked = airings.select("*", F.lag(before).over(order).alias("previous"), F.lead("row").over(order).alias("next_row"))
    watched = interval_slot_watches(intervals, airings).distinct()

    # Each watcher counts for the airing itself and, as a former viewer, for the next one.
    sides = watched.join(linked.select("row", "next_row"), "row").select(
        "box_id",
        F.inline(
            F.array(
                F.struct(F.col("row").alias("airing"), F.lit(True).alias("now")),
                F.struct(F.col("next_row").alias("airing"), F.lit(False).alias("now")),
            )
        ),
    )
    moves = stored(
        sides.where(F.col("airing").isNotNull()).groupBy("airing", "box_id").agg(
            F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("then")
        ),
        "moves",
    )
    # A new viewer did not watch this channel then, so any viewing in that time was elsewhere.
    fresh = moves.where(F.col("now") & ~F.col("then")).join(
        linked.where(F.col("previous").isNotNull()).select(F.col("row").alias("airing"), "previous"), "airing"
    )
    asked = fresh.select(
        "airing", F.col("box_id").alias("channel_number"), "previous.start_timestamp", "previous.end_timestamp"
    )
    elsewhere = spans_over_slots(viewing_spans(intervals), asked, "span_start", "span_end", "box_id", growth=BOX_GROWTH)
    won = elsewhere.select("airing", "box_id").distinct().groupBy("airing").agg(F.count(F.lit(1)).alias("won"))
    totals = moves.groupBy("airing").agg(
        F.count_if("now").alias("viewers"),
        F.count_if(F.col("now") & F.col("then")).alias("kept"),
        F.count_if(~F.col("now")).alias("lost"),
    )
    flow = linked.where(F.col("previous").isNotNull()).withColumnRenamed("row", "airing")
    flow = flow.join(totals, "airing", "left").join(won, "airing", "left").fillna(0, ["viewers", "kept", "won", "lost"])
    return flow.select(
        F.col("airing").alias("row"), "channel_number", "title", F.col("previous.row").alias("previous_row"),
        "viewers", "kept", "won", (F.col("viewers") - F.col("kept") - F.col("won")).alias("joined"), "lost",
    )


def on_air(slots: DataFrame) -> DataFrame:
    """(row, title, type, channel_number, start_timestamp, end_timestamp): stretches with the one slot on air in each.

    The slot that started last is on air, so an advert interrupts the programme
    around it; then the one that ends first, then the smallest row.
    """
    good = valid_slots(slots).select("row", "title", "type", "channel_number", "start_timestamp", "end_timestamp")
    edges = good.select("channel_number", F.explode(F.array("start_timestamp", "end_timestamp")).alias("piece_start")).distinct()
    following = F.lead("piece_start").over(Window.partitionBy("channel_number").orderBy("piece_start"))
    pieces = edges.select(F.col("channel_number").alias("piece_channel"), "piece_start", following.alias("piece_end"))
    covering = spans_over_slots(pieces, good, "piece_start", "piece_end", "piece_channel")
    first = F.struct((-F.col("start_timestamp")).alias("latest"), "end_timestamp", "row")
    best = covering.groupBy("piece_channel", "piece_start", "piece_end").agg(
        F.min_by(F.struct("row", "title", "type"), first).alias("slot")
    )
    return best.select(
        "slot.*",
        F.col("piece_channel").alias("channel_number"),
        F.col("piece_start").alias("start_timestamp"),
        F.col("piece_end").alias("end_timestamp"),
    )


def viewing_by_box_and_title(intervals: DataFrame, slots: DataFrame) -> DataFrame:
    """(box_id, title, type, viewing_us, airings): viewing time, each moment credited to the one slot on air."""
    stretches = stored(on_air(slots), "on-air")
    credited = spans_over_slots(viewing_spans(intervals), stretches, "span_start", "span_end", "span_channel")
    # Both sums below find their rows together after this one shuffle.
    credited = credited.select("box_id", "title", "type", "row", _viewed_us().alias("us")).repartition("box_id", "title")
    # Summed per slot first: a slot interrupted by adverts is one airing.
    per_slot = credited.groupBy("box_id", "title", "type", "row").agg(F.sum("us").alias("us"))
    return per_slot.groupBy("box_id", "title", "type").agg(F.sum("us").alias("viewing_us"), F.count(F.lit(1)).alias("airings"))


def run_programme_stay_curves(spark: SparkSession, folder: str) -> DataFrame:
    return programme_stay_curves(intervals_at(spark, folder), tables(spark, folder).slots())


def run_audience_flow(spark: SparkSession, folder: str) -> DataFrame:
    return audience_flow(intervals_at(spark, folder), tables(spark, folder).slots())


def run_viewing_by_box_and_title(spark: SparkSession, folder: str) -> DataFrame:
    return viewing_by_box_and_title(intervals_at(spark, folder), tables(spark, folder).slots())
