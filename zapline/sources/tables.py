"""Declared schemas and readers for the four input datasets.

Every read states its schema up front, so no job pays for inference and a
drifting file fails loudly instead of changing a report.  Readers return the
full declared columns; Catalyst prunes what a plan does not use and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

# The raw box log as it lands: one row per line of a landed file.
STB_LOG_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("received_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

# Channel table keyed by channel number.
CHANNEL_SCHEMA = StructType(
    [
        StructField("number", LongType()),
        StructField("name", StringType()),
        StructField("categories", StringType()),
    ]
)

# Broadcast schedule keyed by row; bounds in epoch microseconds.
SLOT_SCHEMA = StructType(
    [
        StructField("row", LongType()),
        StructField("start_timestamp", LongType()),
        StructField("end_timestamp", LongType()),
        StructField("channel_number", LongType()),
        StructField("title", StringType()),
        StructField("type", StringType()),
        StructField("categories", StringType()),
        StructField("description", StringType()),
    ]
)

# Cell export of the subscriber table: one row per cell version.
CELL_SCHEMA = StructType(
    [
        StructField("row_key", StringType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("version", LongType()),
        StructField("value", StringType()),
    ]
)

# Typed events after parsing the log.
EVENT_COLUMNS = ["box_id", "power", "channel", "timestamp", "source_file", "line_no", "received_at"]


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a flat table export with a declared schema."""
    return spark.read.format(fmt).schema(schema).load(path)


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """A plain text log, one event per line, with the columns of a landed log.

    A line's number is its file's running row number, which orders lines within
    the file; the file's time of change stands for the time of landing.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
    )


@dataclass(frozen=True)
class TableFolder:
    """The four datasets stored as ``<name>.parquet`` under one folder."""

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def log(self) -> DataFrame:
        return read_table(self.spark, self._path("stb_log"), STB_LOG_SCHEMA)

    def channels(self) -> DataFrame:
        return read_table(self.spark, self._path("channel_info"), CHANNEL_SCHEMA)

    def slots(self) -> DataFrame:
        return read_table(self.spark, self._path("day_part_slots"), SLOT_SCHEMA)

    def cells(self) -> DataFrame:
        return read_table(self.spark, self._path("subscriber_cells"), CELL_SCHEMA)
