import math
import random

from zapline.operators.quantiles import exact_quantiles


def test_equals_sorted_values(spark):
    rng = random.Random(3)
    groups = {
        "ties": [rng.choice([0, 5, 5, 9]) for _ in range(1001)], "one": [7], "wide": [int(10 ** rng.uniform(0, 15)) for _ in range(3000)],
        "dense": [1_000_000 + rng.randrange(500) for _ in range(2000)], "even": list(range(10)),
    }
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs] + [("none", None)], "g string, v long")
    got = {r.g: r for r in exact_quantiles(df, "g", "v", "n", {"half": "0.5", "most": "0.9"}, "top").collect()}
    for g, values in groups.items():
        values.sort()
        want = [len(values), values[math.ceil(len(values) / 2) - 1], values[math.ceil(len(values) * 9 / 10) - 1], values[-1]]
        assert [got[g].n, got[g].half, got[g].most, got[g].top] == want
    assert tuple(got["none"]) == ("none", 1, None, None, None)
