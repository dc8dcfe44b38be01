"""Mergeable frequency summaries for heavy hitters in bounded memory.

``frequent_items`` runs the Misra-Gries algorithm on every partition over Arrow
batches: each batch is counted with pandas, folded into a table of at most ``capacity``
counters, and the table is shrunk by its (capacity+1)-th largest value whenever it
overflows. Each partition emits at most ``capacity`` rows; summing the partition summaries
per item (one small shuffle) gives estimates that undercount by at most
``N / (capacity + 1)``, where N is the number of items seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.runtime import ship_by_value

ship_by_value(__name__)


def _shrink(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    shrunk = counts - cut
    return shrunk[shrunk > 0]


def _partition_summary(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            items = batch["item"].dropna()
            seen += len(items)
            if items.empty:
                continue
            summary = summary.add(items.value_counts(), fill_value=0).astype("int64")
            summary = _shrink(summary, capacity)
        out = pd.DataFrame({"item": summary.index.astype(object), "count": summary.values.astype("int64")})
        yield out

    return summarise


def frequent_items(df: DataFrame, column: str, capacity: int = 4096) -> DataFrame:
    """``(item, count_est)`` for the items that survive the per-partition summaries.

    Every item with a true count above ``N / (capacity + 1)`` is present, and
    ``count - N / (capacity + 1) <= count_est <= count``.
    """
    items = df.select(F.col(column).cast("string").alias("item"))
    summaries = items.mapInPandas(_partition_summary(capacity), "item string, count long")
    return summaries.groupBy("item").agg(F.sum("count").alias("count_est"))
