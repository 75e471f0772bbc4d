"""Cleans texts line by line and rejects those that lose too much.

Rules look at one line at a time: lines without closing punctuation, menus,
boilerplate, repeated lines and lines full of symbols or capitals fail.  A
document whose failed lines hold more than a set share of its text is rejected.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .rows import hash_words, map_columns, read_documents, text_bytes, window_hashes

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
#: Marks that end a sentence in any script, and quotes or brackets after them.
CLOSING = re.compile(r"""[.!?:;…。．！？｡؟۔؛।॥։።၊။။።᙮᠃᠉‼⁇⁈⁉]["'”’»›)\]」』》]*$""")
#: Notices that no prose contains.
NOTICE = re.compile(r"\b(?:all rights reserved|lorem ipsum|skip to (?:main )?content|enable javascript|powered by \w+$)\b|^we use cookies\b", re.IGNORECASE)
#: Words of buttons and notices; a line needs two different ones, or to be little else.
BOILERPLATE = re.compile(
    r"\b(?:accept|click here|cookies?|log ?in|privacy policy|read more|register|share (?:this|on)|sign (?:in|up)|subscribe"
    r"|terms of (?:use|service))\b",
    re.IGNORECASE,
)
#: Shorter lines without closing punctuation are menu entries or captions.
MENU_WORDS = 6
#: Largest share of a line's characters that may be symbols, and of its letters that may be capitals.
MOST_SYMBOLS, MOST_CAPITALS = 0.1, 0.6


def _is_boilerplate(line: str, words: int) -> bool:
    if NOTICE.search(line):
        return True
    marks = {m.lower() for m in BOILERPLATE.findall(line)}
    return len(marks) > 1 or bool(marks) and words <= MENU_WORDS and 2 * sum(len(m.split()) for m in marks) >= words


def line_fault(line: str) -> str | None:
    """The first rule that a line with words breaks, if any."""
    words = line.split()
    solid = "".join(words)
    if sum(map(solid.count, "#*$%&|<>{}")) > MOST_SYMBOLS * len(solid):
        return "symbols"
    letters = sum(map(str.isalpha, solid)) if solid.upper() == solid else 0
    if len(words) >= MENU_WORDS and letters > MOST_CAPITALS * len(solid):
        return "capitals"
    if len(words) <= 3 * MENU_WORDS and _is_boilerplate(line, len(words)):
        return "boilerplate"
    if not CLOSING.search(line.rstrip()):
        return "menu" if len(words) < MENU_WORDS else "punctuation"
    return None


def measure(data: bytes, most_lost: float) -> tuple[int, int, int, int, int, int, float, str]:
    """(words, word_chars, symbols, dup_lines, repeat_words, base_failed, share of text lost to line rules, text left)."""
    words = data.split()
    windows = window_hashes(hash_words(words), 8)
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[place] > 1) if len(windows) else np.empty(0, np.int64)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + 8, -1)
    repeat_words = int((np.cumsum(covered)[:-1] > 0).sum())
    seen, left, dup_lines, lost, total = set(), [], 0, 0, 0
    for line in data.split(b"\n"):
        solid = len(line.translate(None, WHITE_SPACE))
        if solid:
            total += solid
            again = line in seen
            seen.add(line)
            dup_lines += again
            if again or line_fault(line.decode("utf-8", "replace")) is not None:
                lost += solid
                continue
        left.append(line)
    word_chars = len(data.translate(None, WHITE_SPACE).decode("utf-8", "replace"))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    failed = len(words) < 20 or 100 * repeat_words > 30 * len(words)
    return len(words), word_chars, symbols, dup_lines, repeat_words, failed, lost / max(total, 1), b"\n".join(left).decode("utf-8", "replace")


def judge_documents(docs: DataFrame, most_lost: float = 0.5) -> DataFrame:
    """Counts, verdict and cleaned text of every document.

    ``base_failed`` marks texts of under 20 words, or with over 30 per cent of
    their words in repeated runs of eight.  ``kept`` is false for those and for
    texts that lose more than ``most_lost`` of their characters to the line
    rules.  ``text`` comes back without the lines that failed; the counts are
    those of the whole text.  Null texts count as empty ones and fail.  Other
    columns are ignored.
    """

    def run(ids, data):
        found = [measure(t, most_lost) for t in data]
        columns = list(zip(*found))
        kept = [not failed and lost <= most_lost for *_, failed, lost, _ in found]
        return ids, *columns[:6], kept, *columns[6:]

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean, lost_share double, text string"
    )
    return map_columns(docs.select("doc_id", text_bytes(F.col("text"))), schema, run)


def run_judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts alone."""
    return judge_documents(read_documents(spark, folder)).drop("text")
