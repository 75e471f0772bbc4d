from collections import Counter

from zapline.plans import reach
from zapline.plans.base import channel_category_bridge, client_types, events_at, known_tunes, tables


def test_equals_plain_sets(spark, data_root):
    folder = f"{data_root}/sf0.001"
    t = tables(spark, folder)
    categories: dict = {}
    for r in channel_category_bridge(t.channels()).collect():
        categories.setdefault(r.number, set()).add(r.category)
    types = {r.number: r.client_type for r in client_types(t.cells()).collect()}
    tuned = {(r.box_id, c) for r in known_tunes(events_at(spark, folder), t.channels()).collect() for c in categories.get(r.number, ())}
    want = Counter((types[box], c) for box, c in tuned if box in types)
    got = {(r.client_type, r.category): r.viewers for r in reach.run_reach_by_client_type_and_category(spark, folder).collect()}
    assert got == want and got
