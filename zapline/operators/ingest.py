"""From raw log lines to typed box events, and the lines that cannot be read.

A line becomes an event when, ignoring surrounding white space, it is one
JSON object (unquoted keys and leading zeros allowed) whose ``box_id`` and
``timestamp`` are integers that fit a bigint, whose ``channel`` is absent,
null, empty, an integer or a string of digits, and whose ``power`` is absent,
null or a string.  Every other line is rejected with the first reason that
applies, in this order:

    null_line, empty_line, malformed, missing_box_id, missing_timestamp,
    bad_box_id, bad_timestamp, bad_channel, bad_power

Rows equal in (source_file, line_no) are copies of one landed line: whole-row
repeats.  Deduplication is a ``distinct`` over the parsed row, which Spark
combines in each map task before shuffling, so even a line repeated a vast
number of times crosses the network once per task.  It is left to the
consumer: distinct counts do not need it, so reach reports skip that shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json_fields as J

# Rejection reasons, in the order they are tested.
REJECT_REASONS = (
    "null_line",
    "empty_line",
    "malformed",
    "missing_box_id",
    "missing_timestamp",
    "bad_box_id",
    "bad_timestamp",
    "bad_channel",
    "bad_power",
)

LINE_KEY = ["source_file", "line_no"]
EVENT_COLUMNS = ["box_id", "power", "channel", "timestamp", "source_file", "line_no", "received_at"]


def classify_lines(log: DataFrame) -> DataFrame:
    """Every raw line with its parsed fields and ``reason`` (NULL when accepted)."""
    parsed = log.select("*", J.parse_object(F.col("line")).alias("_obj"))
    fields = parsed.select(
        "*",
        J.field(F.col("_obj"), "box_id").alias("_box"),
        J.field(F.col("_obj"), "timestamp").alias("_ts"),
        J.field(F.col("_obj"), "channel").alias("_ch"),
        J.field(F.col("_obj"), "power").alias("_pw"),
    )
    kinds = fields.select(
        "*",
        J.json_type(F.col("_box")).alias("_box_k"),
        J.json_type(F.col("_ts")).alias("_ts_k"),
        J.json_type(F.col("_ch")).alias("_ch_k"),
        J.json_type(F.col("_pw")).alias("_pw_k"),
    )
    typed = kinds.select(
        "*",
        F.when(J.is_bigint(F.col("_box_k")), F.variant_get("_box", "$", "bigint")).alias("_box_id"),
        F.when(J.is_bigint(F.col("_ts_k")), F.variant_get("_ts", "$", "bigint")).alias("_timestamp"),
        J.channel_text(F.col("_ch"), F.col("_ch_k")).alias("_channel"),
        J.power_text(F.col("_pw"), F.col("_pw_k")).alias("_power"),
    )
    line = F.col("line")
    reason = (
        F.when(line.isNull(), F.lit("null_line"))
        .when(J.trimmed(line) == F.lit(""), F.lit("empty_line"))
        .when(F.col("_obj").isNull(), F.lit("malformed"))
        .when(J.is_absent_or_null(F.col("_box_k")), F.lit("missing_box_id"))
        .when(J.is_absent_or_null(F.col("_ts_k")), F.lit("missing_timestamp"))
        .when(F.col("_box_id").isNull(), F.lit("bad_box_id"))
        .when(F.col("_timestamp").isNull(), F.lit("bad_timestamp"))
        .when(F.col("_channel").isNull(), F.lit("bad_channel"))
        .when(F.col("_power").isNull(), F.lit("bad_power"))
    )
    parsed_fields = F.struct(
        F.col("_box_id").alias("box_id"),
        F.col("_power").alias("power"),
        F.col("_channel").alias("channel"),
        F.col("_timestamp").alias("timestamp"),
        reason.alias("reason"),
    )
    # A one-row generator is an optimizer barrier: without it a later filter on
    # ``reason`` is pushed below this projection with the parser inlined into
    # every test of the chain, and each line would be parsed twenty times.
    # The raw columns stay outside the generator so unused ones are pruned
    # from the scan.
    return typed.select("source_file", "line_no", "received_at", "line", F.inline(F.array(parsed_fields)))


def accepted_events(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed events of the accepted lines; one per landed line when ``dedupe``."""
    events = classify_lines(log).where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    return events.distinct() if dedupe else events


def rejected_lines(log: DataFrame) -> DataFrame:
    """The quarantine: one row per distinct rejected line with its reason."""
    rejected = classify_lines(log).where(F.col("reason").isNotNull())
    return rejected.select(*LINE_KEY, "line", "reason").distinct()


def fail_on_rejected(classified: DataFrame) -> DataFrame:
    """Accepted rows of ``classify_lines``; the job fails on a rejected line, naming it."""
    message = F.concat(
        F.lit("rejected log line "),
        F.coalesce(F.col("source_file"), F.lit("?")),
        F.lit(":"),
        F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
        F.lit(" ("),
        F.col("reason"),
        F.lit(")"),
    )
    check = F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
    return classified.where(check.cast("boolean"))


def extract_fields(
    log: DataFrame,
    required: tuple[str, ...] = ("box_id", "timestamp"),
    optional: Mapping[str, str] | None = None,
) -> DataFrame:
    """Named fields of each line as text, without type checks.

    A line qualifies when it is one object in the lenient dialect and every
    required key is present and not null.  Strings lose their quotes, numbers
    become their digits, and a missing or null optional field takes its
    default.  One row per distinct (source_file, line_no).
    """
    optional = dict(optional if optional is not None else {"power": "", "channel": ""})
    # As in ``classify_lines``, the generator keeps the parser out of the tests that follow it.
    obj = log.select(*LINE_KEY, F.inline(F.array(F.struct(J.parse_object(F.col("line")).alias("_obj")))))
    values = obj.select(
        *LINE_KEY,
        "_obj",
        *[J.field(F.col("_obj"), name).alias(f"_f_{name}") for name in [*required, *optional]],
    )
    present: Column = F.col("_obj").isNotNull()
    for name in required:
        present = present & ~J.is_absent_or_null(J.json_type(F.col(f"_f_{name}")))
    outputs = [J.as_text(F.col(f"_f_{name}")).alias(name) for name in required]
    outputs += [F.coalesce(J.as_text(F.col(f"_f_{name}")), F.lit(default)).alias(name) for name, default in optional.items()]
    return values.where(present).select(*LINE_KEY, *outputs).distinct()
