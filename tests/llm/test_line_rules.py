import pytest

from zapline.llm.line_rules import judge_documents, line_fault, measure


def repeated_words(words: list[str]) -> int:
    runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    return len({k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)})


@pytest.mark.parametrize(
    "text",
    ["", " \n\t", "one two", "a b c d e f g h i " * 3, "x " * 9, "été 日本 # $5\nété 日本 # $5\n\n\nété", "A b c d e f g h. a b c d e f g h."],
)
def test_counts_equal_a_plain_recount(text):
    words = text.split()
    lines = [line for line in text.split("\n") if line.split()]
    got = measure(text.encode(), 0.5)
    assert got[:5] == (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated_words(words)
    )


def test_each_rule():
    assert line_fault("A plain sentence of prose, as found in articles.") is None
    assert line_fault("Home") == "menu"
    assert line_fault("We use cookies to improve this site.") == "boilerplate"
    assert line_fault("one | two | three | four") == "symbols"
    assert line_fault("BUY NOW AND SAVE MORE THAN EVER.") == "capitals"
    assert line_fault("a long line that just stops in the middle of") == "punctuation"


# Sentences invented for the test.
@pytest.mark.parametrize(
    "line",
    [
        "She kept the catalog in a drawer near the window.", "He looked at the design in the museum.", "The cookie was still warm.",
        "They sign in ink, never in pencil.", "यह एक साधारण वाक्य है।", "هل هذا سؤال عادي؟", "她说：“明天见。”",
    ],
)
def test_prose_passes(line):
    assert line_fault(line) is None


@pytest.mark.parametrize("line", ["Sign in or register.", "Read more.", "© 2020 Site. All rights reserved.", "By using the site you accept our terms of use and privacy policy."])
def test_boilerplate_fails(line):
    assert line_fault(line) == "boilerplate"


def test_verdicts(spark):
    prose = " ".join(f"word{i}" for i in range(30)) + "."
    rows = [(1, prose, 0), (2, prose + "\nHome\nAbout", 0), (3, "short.", 0), (4, None, 0), (5, "", None), (6, prose[:-1], 0), (1, prose, 0)]
    got = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()
    assert sorted((r.doc_id, r.base_failed, r.kept) for r in got) == [
        (1, False, True), (1, False, True), (2, False, True), (3, True, False), (4, True, False), (5, True, False), (6, False, False)
    ]
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_failed_lines_leave_the_text(spark):
    first, second = (" ".join(f"{w}{i}" for i in range(15)) + "." for w in ("été", "word"))
    rows = [(1, f"Home\n{first}\n\n{second}\nWe use cookies to improve this site.\nSee below.\nSee below."), (2, "Home\nAbout"), (3, None)]
    got = {r.doc_id: (r.kept, r.text) for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (True, f"{first}\n\n{second}\nSee below."), 2: (False, ""), 3: (False, "")}
