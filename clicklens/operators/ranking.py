"""Sorting, global top-k and top-k per group.

* ``top_k`` plans as ``TakeOrderedAndProject``: each task keeps its own k best rows and
  only k rows per task reach the final merge, so no full sort of the input happens.
* ``top_k_per_group`` and ``top_k_with_ties`` use ``row_number``/``rank`` filters, which
  Spark plans with ``WindowGroupLimit``: the per-group limit is applied before the
  shuffle as well as after, so a hot group ships at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rn") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank_col`` (ties cut by order)."""
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # The window sees at most k rows: the limit above bounds it.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rn") -> DataFrame:
    """At most ``k`` rows per key, numbered 1..k in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k_with_ties(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` within the key is at most ``k``; ties share a rank."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def sort_by(df: DataFrame, *order: Column | str) -> DataFrame:
    """A total order over the table (range-partitioned sort)."""
    return df.orderBy(*order)
