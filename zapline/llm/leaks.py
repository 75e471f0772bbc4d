"""Finds documents that contain test questions, also with other numbers, names or units.

Both sides are turned into templates: numbers, names and units become typed
placeholders.  Windows of consecutive template words are hashed and joined.
For a match to count, the placeholders must stand for values consistently: the
same value in the question is always the same value in the document, and
different values stay different.  Windows of mostly placeholders and questions
shorter than a window say too little as templates, so they are searched for with
their values.  Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from .rows import read_documents

#: Private-use characters stand for a name, a number and a unit; AFTER follows them in order.
NAME, NUMBER, UNIT, AFTER = "\ue001", "\ue002", "\ue003", "\ue004"
#: Units that may follow a number.
UNITS = (
    "mm|cm|km|m|mi|ft|in|mg|kg|g|lb|oz|ml|l|s|min|h|hours?|minutes?|seconds?|days?|weeks?|years?|"
    "metres?|meters?|miles?|feet|inches|grams?|kilograms?|pounds?|litres?|liters?|dollars?|euros?|cents?|percent"
)
#: Windows with fewer plain words than this must be equal in their values too.
PLAIN_WORDS = 5
#: Slots of the first filter; the set sent to all executors never has more rows.
FILTER_SLOTS = 1 << 20


def template_words(text: Column) -> Column:
    """The words of a text in lower case; names, numbers and units have their placeholder before them.

    A capitalised word is a name unless it begins a sentence.
    """
    # Each pattern begins with the character it looks for, so that most places of a text fail at once.
    text = F.regexp_replace(text, r"(\p{Lu}(?<=[\p{L},;]\s.)\p{L}*)", NAME + "$1")
    text = F.regexp_replace(text, rf"(\p{{N}}) ?({UNITS})(?![\p{{L}}\p{{N}}])", f"$1 {UNIT}$2")
    text = F.regexp_replace(text, r"(\p{N}(?<![\p{L}\p{N}].)\p{N}*(?:[.,]\p{N}+)*)", NUMBER + "$1")
    between = rf"(?:[^\p{{L}}\p{{N}}{NAME}{NUMBER}{UNIT}.,]|[.,](?!\p{{N}}))+"
    return F.array_remove(F.split(F.lower(text), between), "")


def _numbered(texts: DataFrame, *keys: str) -> DataFrame:
    """(keys, words, numbers): template words, and a number for each in which placeholders stand for all values."""
    number = f"transform(words, w -> xxhash64(if(w >= '{NAME}' and w < '{AFTER}', left(w, 1), w)))"
    return texts.select(*keys, template_words(F.col("text")).alias("words")).select(*keys, "words", F.expr(number).alias("numbers"))


def _template(width: int) -> str:
    """The hash of the template words from place ``at``."""
    return f"xxhash64({', '.join(f'get(numbers, at + {k})' for k in range(width))})"


def _is_exact(width: int) -> str:
    """Whether a window has too few plain words for a template."""
    return f"size(filter(slice(words, at + 1, {width}), w -> w < '{NAME}' or w >= '{AFTER}')) < {PLAIN_WORDS}"


def _exact(length: str) -> str:
    """The hash of the words from place ``at`` with their values."""
    return f"xxhash64(translate(array_join(slice(words, at + 1, {length}), ' '), '{NAME}{NUMBER}{UNIT}', ''), 'exact')"


def _item_windows(items: DataFrame, width: int) -> DataFrame:
    """(item_id, item_place, length, template, hash, exact) of every window to search for; a short item is one window.

    ``template`` is the hash of the template words, and ``hash`` the one that
    has to match: with values where ``exact`` is true.
    """
    # The word before an item in a document decides whether the item's first word is a name or a unit there.
    before = F.explode(F.array(F.lit(""), F.lit("a "), F.lit("1 "))).alias("before")
    placed = items.select("item_id", "text", before).select(
        "item_id", F.concat("before", F.trim("text")).alias("text"), F.when(F.col("before") == "", 0).otherwise(1).alias("added")
    )
    words = _numbered(placed, "item_id", "added").withColumn("length", F.least(F.size("words") - F.col("added"), F.lit(width)))
    places = F.explode(F.sequence(F.col("added"), F.size("words") - F.col("length"))).alias("at")
    windows = words.where("length > 0").select("*", places).where("at = added or added = 0")
    template = F.expr(f"case length {' '.join(f'when {k} then {_template(k)}' for k in range(1, width + 1))} end")
    exact = F.expr(f"length < {width} or {_is_exact(width)}")
    found = windows.select("item_id", (F.col("at") - F.col("added")).alias("item_place"), "length", template.alias("template"),
                           F.when(exact, F.expr(_exact("length"))).otherwise(template).alias("hash"), exact.alias("exact"))
    # A window that is a template after any word counts as one.
    same = Window.partitionBy("item_id", "item_place")
    return found.withColumn("exact", F.min("exact").over(same)).distinct()


def _doc_windows(docs: DataFrame, searched: DataFrame, width: int) -> DataFrame:
    """(doc_id, place, hash) of the documents' windows that may be among those searched for."""
    slot = F.pmod(F.col("template"), F.lit(FILTER_SLOTS)).cast("int").alias("slot")
    # At most FILTER_SLOTS integers, whatever the benchmark's size, so it may go to every executor.
    slots = F.broadcast(searched.select(slot).distinct())
    lengths = [r.length for r in searched.where(F.col("length") < width).select("length").distinct().collect()]
    places = _numbered(docs, "doc_id").select("doc_id", "words", "numbers", F.posexplode("numbers").alias("at", "number"))
    hashed = places.select("doc_id", "words", "at", F.lit(width).alias("length"), F.expr(_template(width)).alias("template"))
    if lengths:
        shorter = F.inline(F.array(*[F.struct(F.lit(k).alias("length"), F.expr(_template(k)).alias("template")) for k in [width, *lengths]]))
        hashed = places.select("doc_id", "words", "at", shorter)
    # Only windows that pass the filter are looked at with their values.
    near = hashed.withColumn("slot", slot).join(slots, "slot", "left_semi")
    key = F.expr(f"if(length < {width} or {_is_exact(width)}, {_exact('length')}, template)")
    return near.select("doc_id", F.col("at").alias("place"), key.alias("hash"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 8, least_share: float = 0.5) -> DataFrame:
    """Pairs (doc_id, item_id, share) where a document holds at least ``least_share`` of an item's windows.

    The share is that of all windows or that of the templates among them,
    whichever is higher.  Items under ``width`` words are found where a
    document has the same words.  Null texts and ids match nothing.  Repeated
    rows and equal items give one pair for each distinct id.  Columns other
    than doc_id, text and item_id, text are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").dropDuplicates(["item_id"])
    searched = stored(_item_windows(items, width), "item-windows")
    hits = _doc_windows(docs, searched, width).join(searched, "hash").select("doc_id", "item_id", "place", "item_place", "length", "exact")
    # Windows that keep the same distance belong to one stretch of text.
    runs = stored(
        hits.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(
            F.min("item_place").alias("start"), F.max(F.col("item_place") + F.col("length")).alias("end"),
            F.collect_set(F.struct("item_place", "exact")).alias("item_places"),
        ),
        "leak-runs",
    )
    doc_values = docs.join(runs.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", template_words(F.col("text")).alias("doc_words")
    )
    item_values = items.select("item_id", template_words(F.col("text")).alias("item_words"))
    pairs = F.expr(
        "filter(zip_with(slice(item_words, start + 1, end - start), slice(doc_words, start + shift + 1, end - start),"
        f" (i, d) -> named_struct('i', i, 'd', d)), p -> p.i rlike '^[{NAME}{NUMBER}{UNIT}]')"
    )
    consistent = F.expr(
        "size(array_distinct(slots)) = size(array_distinct(slots.i)) and size(array_distinct(slots)) = size(array_distinct(slots.d))"
    )
    sizes = searched.select("item_id", "item_place", "exact").distinct().groupBy("item_id").agg(
        F.count("*").alias("all_windows"), F.count_if(~F.col("exact")).alias("all_templates")
    )
    return (
        runs.join(doc_values, "doc_id")
        .join(item_values, "item_id")
        .select("doc_id", "item_id", "item_places", pairs.alias("slots"))
        .where(consistent)
        # A window of the item counts once, however often the document repeats it.
        .select("doc_id", "item_id", F.explode("item_places").alias("window"))
        .distinct()
        .groupBy("doc_id", "item_id")
        .agg(F.count("*").alias("windows"), F.count_if(~F.col("window.exact")).alias("templates"))
        .join(sizes, "item_id")
        .select("doc_id", "item_id", F.expr("greatest(windows / all_windows, try_divide(templates, all_templates))").alias("share"))
        .where(F.col("share") >= least_share)
    )


def run_find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    return find_leaks(read_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
