import heapq
import random
import re

from zapline.llm.conversations import apply_repairs, cheapest_edits, hash_conversations, plan_repairs

WELL_FORMED = re.compile("(s?(ua)+)?")
SO_FAR = re.compile("s?(ua)*u?")


def search_edits(symbols: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair, by searching all edits in the order of cost and text."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, letters, i, roles = heapq.heappop(queue)
        if i == len(symbols) and WELL_FORMED.fullmatch(roles):
            return cost, letters
        if (i, roles[-1:]) in seen or not SO_FAR.fullmatch(roles):
            continue
        seen.add((i, roles[-1:]))
        for role in "ua":
            heapq.heappush(queue, (cost + 2, letters + "I", i, roles + role))
        if i < len(symbols):
            heapq.heappush(queue, (cost + 3, letters + "D", i + 1, roles))
            if symbols[i] != "-":
                extra, own = symbols[i].isupper(), symbols[i].lower()
                heapq.heappush(queue, (cost + extra, letters + "K", i + 1, roles + own))
                for role in "ua":
                    heapq.heappush(queue, (cost + 2 + extra, letters + "R", i + 1, roles + role))


def test_edits_equal_those_of_a_full_search():
    rng = random.Random(1)
    for _ in range(2000):
        symbols = "".join(rng.choice("suaxSUAX-") * rng.choice([1, 1, 1, 2, 3, 5]) for _ in range(rng.randrange(6)))
        assert cheapest_edits(symbols) == search_edits(symbols), symbols


def test_long_runs():
    cost, letters = cheapest_edits("u" * 1_000_000)
    assert cost == 1_000_000 and letters[:4] == "KRKR"


# The chat turns below are made up for these tests.
TURNS = [
    (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"), (1, 3, "user", "Bye"),
    (2, None, "system", "Be brief."), (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 6, "robot", "So."),
    (3, 1, None, None), (3, 2, "user", " \t "),
    (None, 0, "user", "Alone."),
]


def test_faults_and_repairs(spark):
    turns = spark.createDataFrame([(*t, "x", 0) for t in TURNS], "conv_id long, turn long, role string, text string, cost string, kind int")
    plans = plan_repairs(turns)
    assert {r.conv_id: tuple(r)[1:] for r in plans.collect()} == {
        1: (1, 0, 0, 1, 0, 3, "KKD"),
        2: (0, 0, 1, 0, 2, 5, "KKDR"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    repaired = apply_repairs(turns, plans)
    rows = sorted((r.conv_id or 0, r.place, r.role, r.text) for r in repaired.collect())
    assert rows == [
        (0, 0, "user", "Alone."), (0, 1, "assistant", ""),
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"),
        (2, 0, "system", "Be brief."), (2, 1, "user", "Why?"), (2, 2, "assistant", "So."),
    ]
    assert {r.conv_id for r in hash_conversations(repaired).collect()} == {None, 1, 2}
    assert plan_repairs(turns.limit(0)).collect() == [] == apply_repairs(turns.limit(0), plans.limit(0)).collect()
