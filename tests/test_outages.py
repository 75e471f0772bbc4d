"""Outages in made-up audiences, against a plain search minute by minute."""

import random
import statistics

from zapline.plans.outages import channel_outages

DAY, MINUTE = 86_400_000, 60_000
AUDIENCE = "number long, minute_ms long, viewers long"


def plain_outages(viewers, days):
    found = []
    for channel in {c for c, _ in viewers}:
        run = []
        for m in range(0, days * DAY + MINUTE, MINUTE):
            norm = statistics.median(viewers.get((channel, d * DAY + m % DAY), 0) for d in range(days))
            now = viewers.get((channel, m), 0)
            if m < days * DAY and norm >= 10 and now < norm / 2:
                run.append((m, norm - now))
                continue
            if len(run) >= 10:
                found.append((channel, run[0][0], len(run), float(sum(lost for _, lost in run))))
            run = []
    return sorted(found)


def test_outages_equal_a_plain_search(spark):
    days, rng = 4, random.Random(5)
    viewers = {}
    for channel, usual in ((1, 20), (2, 11), (3, 4)):
        for d in range(days):
            # Around midnight, so that an outage can cross it.
            for m in [*range(60), *range(1380, 1440)]:
                viewers[channel, d * DAY + m * MINUTE] = usual + rng.randrange(3)
    for m in range(1425, 1440 + 12):
        viewers.pop((1, m * MINUTE))  # no viewers at all, across midnight
    for m in range(2 * 1440, 2 * 1440 + 10):
        viewers[2, m * MINUTE] = 2  # just long enough
    for m in range(3 * 1440 + 20, 3 * 1440 + 29):
        viewers[2, m * MINUTE] = 0  # one minute too short
    for m in range(1440, 1440 + 30):
        viewers.pop((3, m * MINUTE))  # too small a channel
    rows = [(c, m, n) for (c, m), n in viewers.items() if n]
    got = channel_outages(spark.createDataFrame(rows, AUDIENCE), 0, days * DAY)
    want = plain_outages(viewers, days)
    assert sorted(tuple(r) for r in got.select("number", "from_ms", "minutes", "lost").collect()) == want
    assert [w[:3] for w in want] == [(1, 1425 * MINUTE, 27), (2, 2 * DAY, 10)]


def test_steady_and_empty_audiences_have_no_outage(spark):
    rows = [(1, d * DAY + m * MINUTE, 50) for d in range(3) for m in range(30)]
    audience = spark.createDataFrame(rows, AUDIENCE)
    assert channel_outages(audience, 0, 3 * DAY).collect() == []
    assert channel_outages(audience.limit(0), 0, 3 * DAY).collect() == []
