"""Operators that learn: accuracy on documents they never learned from, and odd rows."""

import math
import random

import corpus_pipeline
from zapline.llm.language import predict_languages
from zapline.llm.rows import word_hashes
from zapline.llm.toxicity import score_toxicity
from zapline.llm.word_guess import RARE, VOCABULARY, score_texts

ODD = [(1, None), (2, ""), (3, "12 ?!"), (4, "the word " * 30000), (4, "the word")]


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(got) > 150 and sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)


def test_language_of_odd_rows(spark):
    rows = [(i, t, "en", 0.5) for i, t in ODD] + [(9, "autre chose", None, None)]
    got = predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")).collect()
    assert [r.lang_pred for r in sorted(got, key=lambda r: r.doc_id)] == ["und"] * 3 + ["en"] * 3
    unlabelled = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [tuple(r)[2:] for r in predict_languages(unlabelled).collect()] == [("und", 0.0)]
    assert predict_languages(unlabelled.limit(0)).count() == 0


def test_toxicity_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    got = score_toxicity(docs, labels).join(labels, "doc_id").where("held_out").collect()
    hits = sum(r.predicted for r in got if r.toxic)
    false = sum(r.predicted for r in got if not r.toxic)
    assert hits >= 0.8 * sum(r.toxic for r in got) and false <= 0.05 * len(got)


def test_misspelt_insult_is_toxic(spark):
    rng = random.Random(2)
    filler = [f"{a}{b}" for a in ("la", "mo", "tri", "ke") for b in ("ndo", "rin", "stu", "pel")]
    rows = [(i, " ".join(rng.choices(filler, k=40) + ["scoundrel"] * (i % 2) + rng.choices(filler, k=40))) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)] + [(None, 1), (7000, 1)], "doc_id long, toxic int")
    docs = spark.createDataFrame([*rows, (1000, "lando you scoundrell kendo"), (1001, "lando mondo kendo"), (1002, None)], "doc_id long, text string")
    got = {r.doc_id: r.predicted for r in score_toxicity(docs, labels).collect()}
    assert (got[1000], got[1001], got[1002]) == (1, 0, 0)
    assert {r.predicted for r in score_toxicity(docs.limit(3), labels.limit(0)).collect()} == {0}


def test_word_order_matters_to_the_guesser(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["red green blue black white"] * rng.randrange(20, 60))) for i in range(300)]
    mixed = "red green blue black white".split() * 20
    rng.shuffle(mixed)
    docs = spark.createDataFrame([*rows, (1000, " ".join(mixed))], "doc_id long, text string")
    got = {r.doc_id: r.mean_log_likelihood for r in score_texts(docs, every=2, learners=2).collect()}
    assert got[1] > -0.5 > got[1000] + 0.5


def test_guesser_learns_from_every_word(spark):
    rows = [(8 * i, "red green blue black white brown pink grey " * 40) for i in range(100)]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), learners=2).collect()
    assert min(r.mean_log_likelihood for r in got) > -0.5


def test_rare_words_have_their_own_probability(spark):
    # Two words that share a number, one of them five times as frequent as the other.
    words = [f"rare{i}" for i in range(200)]
    numbers = [int(h % RARE) for h in word_hashes(" ".join(words).encode())]
    often, once = next((a, b) for i, a in enumerate(words) for j, b in enumerate(words[:i]) if numbers[i] == numbers[j])
    frequent = " ".join(f"word{i}" for i in range(VOCABULARY - RARE))
    rows = [(i, frequent) for i in range(10)] + [(20 + i, f"word1 {often} word2") for i in range(5)] + [(30, f"word1 {once} word2")]
    got = {r.doc_id: r.log_likelihood for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), learners=2).collect()}
    assert abs(got[20] - got[30] - math.log(5)) < 1e-4


def test_guesser_on_odd_rows(spark):
    got = sorted(tuple(r)[:2] for r in score_texts(spark.createDataFrame(ODD, "doc_id long, text string")).collect())
    assert got == [(1, 0), (2, 0), (3, 2), (4, 2), (4, 60000)]
    empty = score_texts(spark.createDataFrame(ODD[:2], "doc_id long, text string")).collect()
    assert [(r.log_likelihood, r.mean_log_likelihood) for r in empty] == [(0.0, None)] * 2
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) <= set(kept.columns)
    times = kept.groupBy("doc_id").count().collect()
    assert 0.6 * docs.count() < len(times) <= docs.count()
    # The mix takes more words than there are, so some documents come twice.
    assert max(r["count"] for r in times) == 2
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
