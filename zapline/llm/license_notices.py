"""Finds licence names and short licence notices, the latter also with spelling errors.

A notice with at most k errors, cut into k + 1 pieces, has at least one piece
without an error.  Exact search for the pieces is fast and finds every place
worth a closer look; there a bounded-error pattern decides and gives the span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .rows import map_columns, read_documents, text_bytes

#: Names whose words must stand in a row exactly, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of well-known notices, in lower case without punctuation.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: One error is allowed for so many characters of a notice.
CHARS_PER_ERROR = 12

#: A-Z to a-z; all other ASCII characters but letters and digits to a space.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


@dataclass(frozen=True)
class Notice:
    label: str
    text: bytes
    size: int
    errors: int
    pieces: list[tuple[int, bytes]]
    pattern: regex.Pattern

    @classmethod
    def of(cls, text: str, label: str) -> Notice:
        errors = len(text) // CHARS_PER_ERROR
        cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
        pieces = [(a, text[a:b].encode()) for a, b in zip(cuts, cuts[1:])]
        return cls(label, text.encode(), len(text), errors, pieces, regex.compile(f"(?b)(?:{text}){{e<={errors}}}".encode()))

    def may_match(self, text: bytes) -> bool:
        """An error changes three of the notice's triples of characters at most; the others have to be there."""
        triples = {text[k : k + 3] for k in range(len(text) - 2)}
        missing = sum(self.text[k : k + 3] not in triples for k in range(self.size - 2))
        return missing <= 3 * self.errors


_NOTICES = [Notice.of(text, label) for text, label in NOTICES.items()]


def _places(text: bytes, part: bytes) -> list[int]:
    found, at = [], text.find(part)
    while at >= 0:
        found.append(at)
        at = text.find(part, at + 1)
    return found


def find_notices(text: bytes) -> list[tuple[str, int, int, int]]:
    """(label, start, end, errors) in bytes of every notice in folded text."""
    found = []
    for notice in _NOTICES:
        starts = sorted({max(0, at - offset - notice.errors) for offset, piece in notice.pieces for at in _places(text, piece)})
        done = 0
        for start in starts:
            end = start + notice.size + 3 * notice.errors
            # A start that reaches back into the notice before may still belong to the next one.
            if end <= done + notice.size - notice.errors:
                continue
            if (exact := text.find(notice.text, max(start, done), end)) >= 0:
                found.append((notice.label, exact, exact + notice.size, 0))
            elif notice.may_match(text[max(start, done) : end]) and (match := notice.pattern.search(text, max(start, done), end)):
                found.append((notice.label, match.start(), match.end(), sum(match.fuzzy_counts)))
            else:
                continue
            done = found[-1][2]
    return found


def examine(data: bytes) -> tuple[int, int, int | None, int | None, str, str, float, list[dict]]:
    """Word count, exact names, labels, score and notice spans of a text."""
    words = data.translate(_FOLD).split()
    text = b" " + b" ".join(words) + b" "
    # The number of a word is that of the spaces before it.
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    places = [(at, label) for name, label in PHRASES.items() for at in _places(text, f" {name} ".encode())]
    base = list(zip(np.searchsorted(spaces, [at for at, _ in places]).tolist(), [label for _, label in places]))
    notices = find_notices(text)
    edges = np.searchsorted(spaces, [(start + 1, end) for _, start, end, _ in notices]).tolist()
    spans = [
        {"label": label, "first_word": first - 1, "end_word": last, "errors": errors}
        for (label, _, _, errors), (first, last) in zip(notices, edges)
    ]
    certain = max([1 - errors / (end - start) for _, start, end, errors in notices], default=0.0)
    starts = [word for word, _ in base]
    names = {label for _, label in base}
    return (
        len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(names)),
        ",".join(sorted(names | {n[0] for n in notices})), 1.0 if base else certain, spans,
    )


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence names and notices of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    exact names; ``labels`` adds those of notices, listed in ``notices`` with
    their words and errors.  ``score`` is 1 with an exact name, else the best
    notice's share of right characters, else 0.  Null texts count as empty
    ones; other columns are ignored.
    """

    def run(ids, data):
        return ids, *zip(*map(examine, data))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
        " score double, notices array<struct<label: string, first_word: int, end_word: int, errors: int>>"
    )
    return map_columns(docs.select("doc_id", text_bytes(F.col("text"))), schema, run)


def run_find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    return find_licenses(read_documents(spark, folder))
