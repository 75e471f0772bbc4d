"""Derived datasets shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.categories import category_tokens
from ..operators.ingest import accepted_events
from ..operators.viewing import tune_events, viewing_intervals
from ..sources.cells import subscriber_attribute
from ..sources.tables import TableFolder


def tables(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


def channel_category_bridge(channels: DataFrame) -> DataFrame:
    """(number, category): one row per category token occurrence of each channel.

    Spaces become '_' before the text is split at '"', ',', '(', ')' and '*';
    empty tokens are dropped.  NULL categories give one NULL category, text
    without tokens gives none, and a repeated token gives repeated rows.
    """
    return channels.select("number", F.explode(category_tokens(F.col("categories"))).alias("category"))


def known_tunes(events: DataFrame, channels: DataFrame) -> DataFrame:
    """Tune events on channels of the channel table: box_id, number, timestamp."""
    tunes = tune_events(events).where(F.col("channel_number").isNotNull())
    known = channels.select("number").where(F.col("number").isNotNull())
    return tunes.join(known, tunes["channel_number"] == known["number"], "left_semi").select(
        "box_id", F.col("channel_number").alias("number"), "timestamp"
    )


def family_groups(cells: DataFrame) -> DataFrame:
    """(number, family_group) from the newest info:family_group cell."""
    return subscriber_attribute(cells, "family_group")


def client_types(cells: DataFrame) -> DataFrame:
    """(number, client_type) from the newest info:client_type cell."""
    return subscriber_attribute(cells, "client_type")


def events_at(spark: SparkSession, folder: str, dedupe: bool = True) -> DataFrame:
    return accepted_events(tables(spark, folder).log(), dedupe=dedupe)


def intervals_at(spark: SparkSession, folder: str) -> DataFrame:
    return viewing_intervals(events_at(spark, folder, dedupe=False))
