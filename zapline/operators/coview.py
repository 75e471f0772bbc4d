"""Co-viewing counts: for each pair of channels, the boxes that watched both.

Listing every pair of channels a box watched would emit k*(k-1)/2 rows per
box.  Instead each task folds its boxes into a channel-by-channel count
matrix -- the Gram matrix of the box/channel incidence matrix, one BLAS call
per Arrow batch -- and emits only that matrix.  The shuffle is then bounded by
tasks times channels squared, whatever the number of boxes, and the partial
matrices are summed by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PAIR_SCHEMA = StructType(
    [StructField("channel_a", LongType()), StructField("channel_b", LongType()), StructField("shared", LongType())]
)


def _gram_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[tuple[int, int], int] = {}
    for batch in batches:
        if batch.empty:
            continue
        lengths = batch["channels"].map(len).to_numpy()
        flat = np.concatenate([np.asarray(v, dtype=np.int64) for v in batch["channels"] if len(v)] or [np.empty(0, np.int64)])
        if flat.size == 0:
            continue
        labels, cols = np.unique(flat, return_inverse=True)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        incidence = np.zeros((len(lengths), len(labels)), dtype=np.float32)
        incidence[rows, cols] = 1.0
        gram = incidence.T @ incidence
        ia, ib = np.nonzero(np.triu(gram, k=1))
        for a, b in zip(ia, ib):
            key = (int(labels[a]), int(labels[b]))
            totals[key] = totals.get(key, 0) + int(round(gram[a, b]))
    if totals:
        keys = list(totals)
        yield pd.DataFrame(
            {
                "channel_a": [k[0] for k in keys],
                "channel_b": [k[1] for k in keys],
                "shared": [totals[k] for k in keys],
            }
        )


def shared_boxes(box_channel: DataFrame, box_col: str = "box_id", channel_col: str = "number") -> DataFrame:
    """(channel_a, channel_b, shared) for a < b, from (box, channel) rows.

    ``box_channel`` may repeat rows.  Each box's channels are gathered as a set
    (bounded by the channel table, not by the box's activity) before the
    per-task matrix products.
    """
    per_box = box_channel.groupBy(box_col).agg(F.collect_set(F.col(channel_col).cast("bigint")).alias("channels"))
    partial = per_box.select("channels").mapInPandas(_gram_rows, PAIR_SCHEMA)
    return partial.groupBy("channel_a", "channel_b").agg(F.sum("shared").cast("bigint").alias("shared"))
