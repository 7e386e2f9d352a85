"""Set operations on tables of the same columns.

``subtract`` drops every left row that occurs on the right and keeps the other left rows
with their duplicates (an anti join with NULL-safe equality). That differs from both
``DataFrame.subtract`` (which also removes duplicates) and ``exceptAll`` (which removes
only as many copies as the right side holds).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of both tables, duplicates kept, columns matched by name."""
    return a.unionByName(b)


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both tables."""
    return a.intersect(b)


def subtract(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` that never occur in ``b`` (NULLs compare equal), duplicates kept."""
    right = b.select(*[F.col(c).alias(f"__r_{c}") for c in a.columns]).distinct()
    cond = reduce(lambda x, y: x & y,
                  [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in a.columns])
    return a.join(right, cond, "left_anti")
