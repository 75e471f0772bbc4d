"""Repairs the turn structure of conversations with the cheapest edits.

A well-formed conversation may open with a system turn and then alternates
between user and assistant, the assistant speaking last; an empty one is fine
too.  Every turn becomes a symbol for its role and fault, and equal symbols in
a row become one run.  A run's effect on the cost of all that follows is a
small min-plus matrix.  Its binary powers are cached, so a run takes as many
steps as its length has digits.  The edits are then read off run by run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WHITE_SPACE = " \t\n\v\f\r"
#: What stands last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What stands last after a turn whose role begins with that letter; other turns do not fit.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The turn that may be added at any time, or put in another's place.
FILLER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Cost of edits, and of keeping a turn that breaks off.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
NEVER = float("inf")
#: Cheapest way to a well-formed end once no turn is left.
END = (0, 2 * INSERT, INSERT, 0)
#: Symbol of a turn that has to go.  Others are the role's first letter, a capital if the turn breaks off.
GONE = "-"


def edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, state after) of each edit that deals with a turn, by letter."""
    yield "D", DELETE, state
    if symbol != GONE:
        extra = TRUNCATED * symbol.isupper()
        if (state, symbol.lower()) in FOLLOWS:
            yield "K", extra, FOLLOWS[state, symbol.lower()]
        yield "R", REROLE + extra, FILLER[state]


@cache
def power(symbol: str, k: int) -> tuple[tuple[float, ...], ...]:
    """Least cost from each state to each other over 2**k turns with this symbol, inserted turns included."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(row[m] + half[m][j] for m in range(4)) for j in range(4)) for row in half)
    rows = []
    for state in range(4):
        row, spent = [NEVER] * 4, 0
        for _ in range(3):
            for _, cost, after in edits(symbol, state):
                row[after] = min(row[after], spent + cost)
            state, spent = FILLER[state], spent + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def advance(symbol: str, count: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Cost of all that remains before a run, given that cost after it, for each state."""
    for k in range(count.bit_length()):
        if count >> k & 1:
            after = tuple(min(c + v for c, v in zip(row, after)) for row in power(symbol, k))
    return after


@lru_cache(1 << 16)
def unroll(symbol: str, count: int, state: int, after: tuple[float, ...]) -> tuple[str, int]:
    """Letters of the cheapest edits of a run, the least such text, and the state they lead to."""
    if count > 1:
        half = 1 << (count - 1).bit_length() - 1
        first, state = unroll(symbol, count - half, state, relative(advance(symbol, half, after)))
        second, state = unroll(symbol, half, state, after)
        return first + second, state
    before, letters = advance(symbol, 1, after), ""
    while True:
        choices = [(letter, then) for letter, cost, then in edits(symbol, state) if cost + after[then] == before[state]]
        added = FILLER[state]
        if INSERT + before[added] == before[state] and (not choices or choices[0][0] > "I"):
            letters, state = letters + "I", added
        else:
            return letters + choices[0][0], choices[0][1]


def relative(costs: tuple[float, ...]) -> tuple[float, ...]:
    """Only differences decide which edits are cheapest; without the common part, runs meet the cache more often."""
    least = min(costs)
    return tuple(c - least for c in costs)


def cheapest_edits(symbols: Iterable[str]) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the cheapest repair; of equally cheap ones, the least text."""
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    costs = [END]
    for symbol, count in reversed(runs):
        costs.append(advance(symbol, count, costs[-1]))
    letters, state = [], START
    for (symbol, count), after in zip(runs, costs[-2::-1]):
        now, state = unroll(symbol, count, state, relative(after))
        letters.append(now)
    return int(costs[-1][START]), "".join(letters) + "I" * (END[state] // INSERT)


def _in_order(turns: DataFrame) -> DataFrame:
    """Whole conversations in each partition, their turns in order.  Sorting spills to disk, so a long one needs no memory."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "kind", F.asc_nulls_first("turn"), "role", "hash")


def _stream(df: DataFrame, schema: str, function) -> DataFrame:
    """``function`` turns the rows of a partition, one after the other, into rows of ``schema``."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in function(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            rows.append(row)
            size += sum(len(x) for x in row if isinstance(x, str))
            if len(rows) == 4096 or size > 1 << 22:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), target)], schema=target)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), target)], schema=target)

    return df.mapInArrow(run, schema)


def _filled(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn("hash", F.xxhash64("role", "text"))


def _breaks_off(solid: Column) -> Column:
    return ~(solid.endswith(".") | solid.endswith("!") | solid.endswith("?"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation (conv_id, turn, role, text).

    A turn's first fault counts: ``blank``, ``duplicate`` (same role and text
    as an earlier one) or ``truncated`` (no closing mark).  ``gaps`` counts
    missing turn numbers and ``illegal`` neighbours in the wrong order.
    ``audit`` has a letter for each edit and ``cost`` their cost.

    Turns without a number come first, turns with the same number by role and
    then in a fixed order.  Null roles and texts count as one space.  A null
    conv_id is a conversation of its own.  Other columns are ignored; an empty
    table gives an empty one.  Of each turn, only its symbol, number and a hash
    are held in memory, and only for one conversation at a time.
    """

    def plan(rows):
        for conv, group in groupby(rows, itemgetter(0)):
            seen, numbers, symbols = set(), set(), []
            counts, illegal, last = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
            for _, turn, initial, key, blank, breaks_off in group:
                if turn is not None:
                    numbers.add(turn)
                fault = "blank" if blank else "duplicate" if key in seen else "truncated" if breaks_off else None
                seen.add(key)
                if fault:
                    counts[fault] += 1
                illegal += last is not None and last + initial not in ("su", "ua", "au")
                last = initial
                letter = initial if initial in ("s", "u", "a") else "x"
                symbols.append(GONE if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            yield conv, gaps, *counts.values(), illegal, *cheapest_edits(symbols)

    solid = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    signs = _in_order(
        _filled(turns).select(
            "conv_id", F.lit(1).alias("kind"), "turn", F.col("role"), "hash", (solid == "").alias("blank"), _breaks_off(solid).alias("breaks_off")
        )
    ).select("conv_id", "turn", F.substring("role", 1, 1), "hash", "blank", "breaks_off")
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return _stream(signs, schema, plan)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of the repaired conversations, given ``plan_repairs`` of the same turns.

    Added turns have an empty text.  A conversation that loses all its turns
    has no rows.  Each conversation lies in one partition, in order.
    """

    def apply(rows):
        for conv, group in groupby(rows, itemgetter(0)):
            state, place = START, 0
            *_, audit = next(group)
            for letter in audit:
                role = text = ""
                if letter != "I":
                    _, role, text = next(group)
                    if letter == "D":
                        continue
                state = FOLLOWS[state, role[0]] if letter == "K" else FILLER[state]
                yield conv, place, role if letter == "K" else ROLES[state], text
                place += 1

    nothing = F.lit(None).cast(turns.schema["turn"].dataType)
    audits = plans.select("conv_id", F.lit(0).alias("kind"), nothing.alias("turn"), F.lit("").alias("role"), F.lit(0).cast("long").alias("hash"), F.col("audit").alias("text"))
    both = _filled(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "hash", "text").union(audits)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return _stream(_in_order(both).select("conv_id", "role", "text"), f"conv_id {kind}, place long, role string, text string", apply)


def hash_conversations(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text``, from the result of ``apply_repairs`` as it comes."""

    def run(rows):
        for conv, group in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for _, place, role, text in group:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv, digest.hexdigest()

    return _stream(repaired, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string", run)
