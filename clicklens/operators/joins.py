"""Join helpers: chained left joins with defaults, and semi joins on a short list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_fill(left: DataFrame, rights: Sequence[DataFrame], on: Sequence[str],
                   default=0) -> DataFrame:
    """Left-join each right table on ``on``; their missing values become ``default``.

    Typical use: per-key counts of several kinds, each computed separately, joined onto
    the keys of the first with 0 where a key has none of a kind.
    """
    out = left
    filled: list[str] = []
    for right in rights:
        out = out.join(right, list(on), "left")
        filled += [c for c in right.columns if c not in on]
    return out.fillna({c: default for c in filled})


def semi_join(df: DataFrame, lookup: DataFrame, on: Sequence[str], small: bool = False
              ) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``lookup``.

    ``small`` broadcasts the lookup; pass it only when the lookup's size is bounded (a
    top-k list, a fixed set of ids). Otherwise the planner chooses from size estimates.
    """
    keys = lookup.select(*on).distinct()
    return df.join(F.broadcast(keys) if small else keys, list(on), "left_semi")
