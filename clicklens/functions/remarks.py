"""The city-share remark: the biggest contributors' shares of a group's total, then the rest.

Example for a group with 10 clicks from cities A (5), B (3), C (1) and D (1)::

    A50.00% B30.00% 其他20.00%

Built from built-in aggregation instead of a per-group Python aggregate: counts per
(group, item) come in pre-aggregated, so a group holds one row per item however many
events it counts; the group total and the top items come from two windows over the same
key partitioning, and the remark is assembled from at most ``top`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.text import percent

#: Label of the remainder in a share remark ("other").
OTHER_LABEL = "其他"


def share_remark(counts: DataFrame, keys: Sequence[str], item: str, n: str = "n",
                 top: int = 2, sep: str = " ", other: str = OTHER_LABEL,
                 total_col: str = "total", result_col: str = "result") -> DataFrame:
    """Per group: ``total`` and the remark over items ranked by count, ties by item.

    ``counts`` holds one row per group and item with its count ``n``. Each share is
    ``n / total`` as a percentage rounded half to even to two decimals.
    """
    keys = list(keys)
    group = Window.partitionBy(*keys)
    rank = group.orderBy(F.desc(n), F.asc(item))
    # Both windows share the key partitioning: one exchange, and a group holds one row
    # per item (city name), so it stays small however many clicks it counts.
    best = (counts.select(*keys, item, n, F.sum(n).over(group).alias(total_col),
                          F.row_number().over(rank).alias("__r"))
            .where(F.col("__r") <= top)
            .withColumn("__part", F.concat(F.col(item), percent(n, total_col))))
    parts = best.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("__r", "__part"))).alias("__parts"),
        F.sum(n).alias("__top_n"),
        F.first(total_col).alias(total_col))
    left = F.col(total_col) - F.col("__top_n")
    rest = parts.withColumn("__rest", F.concat(F.lit(other), percent(left, total_col)))
    remark = F.array_join(
        F.array_append(F.transform("__parts", lambda p: p["__part"]), F.col("__rest")), sep)
    return rest.select(*keys, total_col, remark.alias(result_col))


def remark_of_counts(values: pd.Series, counts: pd.Series, top: int = 2, sep: str = " ",
                     other: str = OTHER_LABEL) -> str | None:
    """The remark as an aggregate for SQL text (``functions.udfs.register_aggregate``)."""
    total = int(counts.sum())
    if not total:
        return None
    best = sorted(zip(values, counts), key=lambda pair: (-pair[1], pair[0]))[:top]
    rest = total - sum(n for _, n in best)
    return sep.join(f"{name}{n / total * 100:.2f}%" for name, n in [*best, (other, rest)])
