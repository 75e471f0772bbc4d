import pytest

import corpus_pipeline

# The credential is made up for the test.
SECRET = "password = hunter22"


def prose(word: str) -> str:
    return " ".join(f"the {word}{'abcdefghij'[i % 10]} of {word}{'klmnopqrst'[i // 10]}" for i in range(30))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    question = "which of the seven old bridges did the tired traveller cross before the long night began"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rows = [
        (1, prose("stone")), (1, prose("stone")), (1, prose("river")), (None, prose("cloud")), (None, prose("cloud")),
        (None, f"{prose('grass')} {SECRET}"), (2, f"{prose('light')} {SECRET}"), (2, prose("night")), (None, f"{prose('wheel')} {question}"),
    ]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{path}/documents.parquet")
    return path


@pytest.mark.parametrize(
    ("name", "count", "different"), [("language", 9, 7), ("near_copies", 7, 7), ("benchmark_leaks", 8, 6), ("secrets", 9, 7), ("source_mix", None, 7)]
)
def test_repeated_rows_and_null_ids(spark, folder, name, count, different):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = dict(corpus_pipeline.STAGES)[name](spark, docs, folder).collect()
    assert len({r.text for r in got}) == different
    if count:
        assert len(got) == count
    else:
        words = sum(len(r.text.split()) for r in docs.collect())
        assert abs(sum(r.taken for r in got) - 1.5 * words) <= 1
    if name == "secrets":
        assert not any(SECRET in r.text for r in got) and sum("<secret>" in r.text for r in got) == 2
