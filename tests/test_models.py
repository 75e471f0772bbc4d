"""Graph score and models on small inputs with known answers, made up for the tests."""

import datetime

import numpy as np
from zapline.plans.graph import switch_rank
from zapline.sources.tables import CELL_SCHEMA, CHANNEL_SCHEMA

EVENT_DDL = "box_id long, power string, channel string, timestamp long, source_file string, line_no long, received_at timestamp"
DAY = 86_400_000
T0 = 1_709_510_400_000
LANDED = datetime.datetime(2024, 3, 31, 23, 0, 0)


def test_switch_rank_matches_power_iteration(spark):
    channels = spark.createDataFrame([(c, f"c{c}", None) for c in range(1, 6)], CHANNEL_SCHEMA)
    edges = [(1, 2, 5), (2, 1, 1), (2, 3, 2), (3, 3, 9), (3, 1, 4), (4, 2, 3), (1, 99, 7)]
    matrix = spark.createDataFrame([(a, b, w, 1) for a, b, w in edges], "from_channel long, to_channel long, switches long, boxes long")
    got = {r.number: r.score for r in switch_rank(matrix, channels).collect()}
    n, w = 5, np.zeros((5, 5))
    for a, b, s in edges:
        if a != b and b <= 5:
            w[a - 1, b - 1] += s
    s = np.full(n, 1 / n)
    for _ in range(500):
        out = w.sum(1)
        s = np.full(n, 0.15 / n) + 0.85 * sum(
            (s[a] * w[a] / out[a]) if out[a] else np.full(n, s[a] / n) for a in range(n)
        )
    assert abs(sum(got.values()) - 1) < 1e-9
    for c in range(1, 6):
        assert abs(got[c] - s[c - 1]) / s[c - 1] < 1e-6


def _events(spark, rows):
    return spark.createDataFrame(
        [(b, "", str(ch), ts, "f", i, LANDED) for i, (b, ch, ts) in enumerate(rows)], EVENT_DDL
    )


def _planted(spark, boxes=240):
    channels = spark.createDataFrame([(1, "sport", "Sports"), (2, "news", "News"), (3, "kids", "Kids")], CHANNEL_SCHEMA)
    rows, cells = [], []
    for b in range(boxes):
        kind = b % 2
        main = 1 if kind == 0 else 2
        t = T0 + b * 10_000
        rows += [(b, main, t), (b, main, t + 5_000_000), (b, 3, t + 6_000_000), (b, main, t + 6_300_000)]
        rows.append((b, main, t + 9_000_000))
        cells.append((str(b), "info", "client_type", 1, "sporty" if kind == 0 else "newsy"))
    events = _events(spark, rows)
    return events, channels, spark.createDataFrame(cells, CELL_SCHEMA)
