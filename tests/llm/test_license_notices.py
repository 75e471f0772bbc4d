import random
import re
import time

from zapline.llm.license_notices import NOTICES, PHRASES, examine, find_licenses


def test_exact_names_equal_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["MIT", "license", "GNU", "general", "public", "Apache", "cc", "by", "été", "License,", "cc-by", "x1"]
    texts = {i: " ".join(rng.choice(parts) for _ in range(rng.randrange(60))) for i in range(300)}
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate({c: c + 32 for c in range(65, 91)}))
        places = [(k, label) for k in range(len(words)) for name, label in PHRASES.items() if words[k : k + len(name.split())] == name.split()]
        starts = [k for k, _ in places]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None)
        )
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))


def test_notices_with_spelling_errors(spark):
    rng, rows = random.Random(8), []
    for i, notice in enumerate(NOTICES):
        letters = list(notice)
        for _ in range(len(notice) // 12):  # invented spelling errors
            letters[rng.randrange(len(letters))] = "q"
        rows.append((i, "Some words before. " + "".join(letters).capitalize() + ", and after."))
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, label in enumerate(NOTICES.values()):
        assert label in got[i].labels.split(",")
        assert any(n.label == label and abs(n.first_word - 3) <= 1 for n in got[i].notices)


def plain_notices(words: list[str]) -> set[tuple[str, int, int]]:
    """(label, first word, end word) of each notice without errors."""
    found = set()
    for notice, label in NOTICES.items():
        size = len(notice.split())
        found |= {(label, k, k + size) for k in range(len(words)) if words[k : k + size] == notice.split()}
    return found


def test_neighbouring_notices_are_all_found():
    rng, notices = random.Random(3), list(NOTICES)
    for _ in range(200):
        text = " ".join(rng.choice([rng.choice(notices), notices[0], "some other words"]) for _ in range(rng.randrange(1, 9)))
        got = {(s["label"], s["first_word"], s["end_word"]) for s in examine(text.encode())[-1] if not s["errors"]}
        assert got == plain_notices(text.split())


def test_long_text_full_of_names_and_notices():
    start = time.process_time()
    text = ("cc by mit license " * 50 + next(iter(NOTICES)) + " ").encode() * 10_000
    assert examine(text)[1] == 1_000_000 and time.process_time() - start < 30


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "... !", None), (4, "nothing of the kind " * 20000, "c"), (4, "mit license", "c")]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()
    assert sorted((r.doc_id, r.n_words, r.labels, r.score) for r in got) == [
        (1, 0, "", 0.0), (2, 0, "", 0.0), (3, 0, "", 0.0), (4, 2, "mit", 1.0), (4, 80000, "", 0.0)
    ]
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
