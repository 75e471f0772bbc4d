"""The subscriber table, rebuilt from its cell export.

A wide-column store exports one row per cell version.  A subscriber row is
the newest version of each wanted cell, one column per qualifier; a row key
with none of the wanted cells gives no subscriber.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Qualifiers of family 'info' that make up a subscriber row.
SUBSCRIBER_QUALIFIERS = ("family_group", "client_type", "install_date")


def newest_cells(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """One row per (row_key, qualifier): the value of the highest version."""
    wanted = cells.where((F.col("family") == family) & F.col("qualifier").isin(list(qualifiers)))
    return wanted.groupBy("row_key", "qualifier").agg(F.max_by("value", "version").alias("value"))


def pivot_cells(
    cells: DataFrame, key_name: str, family: str, qualifiers: Sequence[str], key_type: str = "bigint"
) -> DataFrame:
    """Keyed table from a cell export: the row key plus one column per qualifier.

    Qualifiers are filtered before the pivot, so row keys without any wanted
    cell give no row, as a scan of those columns would.
    """
    newest = newest_cells(cells, family, qualifiers)
    wide = newest.groupBy("row_key").pivot("qualifier", list(qualifiers)).agg(F.first("value"))
    return wide.select(F.col("row_key").try_cast(key_type).alias(key_name), *[F.col(q) for q in qualifiers])


def load_subscribers(cells: DataFrame) -> DataFrame:
    """Subscriber table: number, family_group, client_type, install_date."""
    return pivot_cells(cells, "number", "info", SUBSCRIBER_QUALIFIERS)


def subscriber_attribute(cells: DataFrame, qualifier: str) -> DataFrame:
    """(number, <qualifier>) for subscribers that have that cell, newest version."""
    newest = newest_cells(cells, "info", [qualifier])
    return newest.select(F.col("row_key").try_cast("bigint").alias("number"), F.col("value").alias(qualifier))


def load_typed(cells: DataFrame, schema: StructType) -> DataFrame:
    """A table with the columns of ``schema`` from its cells in family 'info'; the first column is the row key.

    The newest version of a cell counts even when its text does not fit the
    column's type; the value is then NULL.
    """
    key, *fields = schema.fields
    wide = pivot_cells(cells, key.name, "info", [f.name for f in fields])
    return wide.select(key.name, *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields])
