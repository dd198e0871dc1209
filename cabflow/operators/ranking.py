"""Top-k per group.

Per group the rank is a ``row_number`` over a window partitioned by the
group key; Spark turns ``row_number() <= k`` into a WindowGroupLimit that
cuts each partition to k rows before the final sort. Without a group key
the top k is a ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 10,
          rank_col: str = "rank") -> DataFrame:
    """Keep the k best rows per ``keys`` by ``order`` and number them from 1."""
    if keys:
        w = Window.partitionBy(*keys).orderBy(*order)
        return (df.withColumn(rank_col, F.row_number().over(w))
                .where(F.col(rank_col) <= k))
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
