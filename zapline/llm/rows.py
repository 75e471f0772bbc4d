"""Helpers shared by the text operators: reading, hashing words, mapping Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def text_bytes(text: Column) -> Column:
    """The UTF-8 bytes of a text; null becomes empty."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def map_columns(df: DataFrame, schema: str, function: Callable[..., Sequence[Sequence]]) -> DataFrame:
    """Pass each Arrow batch to ``function`` as one list per column; it returns the output columns."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = function(*(c.to_pylist() for c in batch.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, target, strict=True)], schema=target
                )

    return df.mapInArrow(run, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers evenly; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space, A-Z in lower case."""
    return hash_words(data.lower().split())


def hash_words(words: list[bytes]) -> np.ndarray:
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive word hashes, in order."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    return mix(total)


def sample_by_key(df: DataFrame, key: str, id_column: str, rows: int) -> DataFrame:
    """About ``rows`` rows for each value of ``key``, the same ones on every run.

    For keys with few values, such as labels: their counts pass through the
    Spark driver, so that no text is shuffled to choose the sample.
    """
    counts = df.groupBy(key).count().where(F.col(key).isNotNull()).collect()
    if not counts:
        return df.limit(0)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], rows / r[1])])[F.col(key)]
    # A uniform number in [0, 1) from the id, so a row's choice does not depend on partitions.
    unit = F.pmod(F.xxhash64(F.col(id_column), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.where(unit < share)
