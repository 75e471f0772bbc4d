import re

from zapline.llm.mixture import mix_documents


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share out by weight again and again until no source is over twice its size."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, left = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in target]
        shares = {s: left * weights[s] / sum(weights[r] for r in rest) for s in rest}
        full = [s for s in rest if shares[s] > 2 * sizes[s]]
        if not full:
            return target | shares
        for s in full:
            target[s] = 2 * sizes[s]
            left -= 2 * sizes[s]


def test_targets_and_taken_words(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").selectExpr(
        "doc_id", "text", "case when source = 'src3' then null when doc_id % 3 = 0 then 'src0' else source end as source", "1 as size"
    )
    rows = {r.doc_id: r for r in mix_documents(docs).collect()}
    given = {r.doc_id: r for r in docs.collect()}
    sizes: dict = {}
    for i, r in given.items():
        assert rows[i].size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        sizes[r.source] = sizes.get(r.source, 0) + rows[i].size
    taken: dict = {}
    for i, r in rows.items():
        taken[given[i].source] = taken.get(given[i].source, 0) + r.taken
        assert 0 <= r.taken <= 2 * r.size and 0 <= r.position <= 1 and r.source_size == sizes[given[i].source]
    for source, target in plain_targets(sizes).items():
        assert abs(taken[source] - target) <= 1
        assert abs(next(r.target for i, r in rows.items() if given[i].source == source) - target) < 1e-6 * target
    again = mix_documents(docs.repartition(5)).collect()
    assert [(r.doc_id, r.taken, r.position) for r in again] == [(r.doc_id, r.taken, r.position) for r in rows.values()]


def test_curriculum_brings_heavy_sources_first(spark):
    rows = [(i, "one two three four", "abc"[i % 3]) for i in range(3000)]
    docs = mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    mean = {s: sum(r.position for r in docs if "abc"[r.doc_id % 3] == s) / 1000 for s in "ac"}
    assert mean["a"] < 0.3 < mean["c"]


def test_every_pass_has_its_position(spark):
    rows = [(i, "one two three four", "a" if i < 500 else "b") for i in range(2000)]
    docs = mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for r in docs:
        assert len(r.positions) == -(-r.taken // r.size) and r.positions == sorted(r.positions)
        assert r.positions[:1] in ([], [r.position])
    # Source a is taken twice; its demand falls from phase to phase as its schedule says.
    times = [t for r in docs if r.doc_id < 500 for t in r.positions]
    shares = [sum(k / 4 <= t < (k + 1) / 4 for t in times) / 1000 for k in range(4)]
    assert len(times) == 1000 and all(abs(a - b) < 0.01 for a, b in zip(shares, (0.4, 0.3, 0.2, 0.1)))


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string"
    got = mix_documents(spark.createDataFrame([(1, None, None), (2, "", "a"), (3, "w", None), (3, "w", None)], schema)).collect()
    assert sorted((r.doc_id, r.size, r.taken) for r in got)[:2] == [(1, 0, 0), (2, 0, 0)] and sum(r.taken for r in got) == 3
    assert mix_documents(spark.createDataFrame([], schema)).collect() == []
