"""Tab-separated report files.

A report is stored as headerless text: the fields of a row joined by one
tab, NULL as an empty field, no quoting.  The target folder must not exist;
Spark's default save mode refuses to write into an existing one, so an old
report is never overwritten or mixed with a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_tsv_lines(report: DataFrame) -> DataFrame:
    """One ``line`` per report row, fields in column order."""
    fields = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in report.columns]
    return report.select(F.concat_ws("\t", *fields).alias("line"))


def write_tsv(report: DataFrame, path: str) -> None:
    """Write the report as tab-separated text files into a new folder ``path``."""
    as_tsv_lines(report).write.mode("errorifexists").text(path)
