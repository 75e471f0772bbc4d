from zapline.llm.leaks import find_leaks

ITEM = "A farmer named Smith sells 12 baskets of apples for 3 dollars each, and then Smith buys 12 new baskets from a trader in town."
CHANGED = "A farmer named Jones sells 40 baskets of apples for 7 dollars each, and then Jones buys 40 new baskets from a trader in town."
MIXED = "A farmer named Jones sells 40 baskets of apples for 7 dollars each, and then Brown buys 55 new baskets from a trader in town."


def find(spark, docs, items):
    docs = spark.createDataFrame(docs, "doc_id long, text string, hash string")
    return sorted((r.doc_id, r.item_id) for r in find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect())


def test_finds_questions_with_other_values(spark):
    docs = [
        (1, "Before it. " + ITEM + " After it.", "x"), (2, "before it, " + CHANGED.replace(" ", "\n"), "x"), (3, MIXED, "x"),
        (4, "A farmer sells apples.", "x"), (5, None, "x"), (6, "", "x"), (7, "12 " * 500, "x"), (1, ITEM, None), (None, ITEM, "x"),
    ]
    items = [(10, ITEM), (11, None), (12, "too short"), (13, "1 2 3 4 5 6 7 8 9 10"), (10, ITEM)]
    assert find(spark, docs, items) == [(1, 10), (2, 10)]
    assert find(spark, docs, []) == find(spark, [], items) == []


def test_repeated_phrase_is_not_the_question(spark):
    phrase = "how many of them are left in the"
    docs = [(1, f"and {phrase} end. " * 5, "x"), (2, f"{phrase} box", "x")] + [(2, f"{phrase} box", "x")] * 5
    assert find(spark, docs, [(10, f"{phrase} basket after all the others have gone")]) == []


def test_finds_exact_copies_of_short_and_dense_questions(spark):
    dense = "Tom has 3 kg, Ann has 5 kg, Bob has 7 kg and Eve has 9 kg, so Tom 3 Ann 5 Bob 7 Eve 9 makes 24 kg."
    short, eight = "What is 7 times 8?", "Paris lies on which river in northern France?"
    docs = [
        (1, f"They ask, {dense} And more.", "x"), (2, dense.replace("3", "4").replace("9", "6"), "x"), (3, f"So {short} It is 56.", "x"),
        (4, "What is 7 times 9?", "x"), (5, f"Tell me, {eight} The Seine.", "x"), (6, eight, "x"), (7, short, "x"),
    ]
    assert find(spark, docs, [(10, dense), (11, short), (12, eight), (13, " ?")]) == [(1, 10), (3, 11), (5, 12), (6, 12), (7, 11)]


def test_finds_every_whole_passage_in_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    items = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    texts = {r.item_id: " ".join(r.text.split()) for r in items.collect()}
    want = {r.doc_id for r in docs.collect() if any(len(t.split()) > 12 and t in " ".join((r.text or "").split()) for t in texts.values())}
    got = {r.doc_id for r in find_leaks(docs, items).collect()}
    assert want and want <= got and len(got - want) <= len(want) // 4
