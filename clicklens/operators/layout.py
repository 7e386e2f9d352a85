"""Control of the physical layout of written output: which rows share a file.

* ``layout_by_hash``  - equal keys in the same partition, hence the same file
* ``layout_by_range`` - partitions hold disjoint, ordered key ranges
* ``layout_by_expr``  - partition chosen by a user rule (``pmod(expr, n)``, NULL to 0)
* ``resize``          - exactly ``n`` partitions (round-robin shuffle), or a narrow coalesce
* ``select_bucket``   - keep the rows of one bucket (prunes files written with partitionBy)
* ``collect_buckets`` - one ordered array per bucket
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def layout_by_hash(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    return df.repartition(n, *keys)


def layout_by_key_number(df: DataFrame, key: str, n: int) -> DataFrame:
    """Equal keys in the same partition, and none of ``n`` partitions empty if there are as
    many keys: the distinct keys are numbered and dealt out in turn. The numbering has one
    row per key, NULL included."""
    number = (F.row_number().over(Window.orderBy(F.asc_nulls_first("__key"))) - 1) % n
    numbers = (df.select(F.col(key).alias("__key")).distinct()
               .withColumn("__number", number.cast("int")))
    placed = df.join(numbers, F.col(key).eqNullSafe(F.col("__key")))
    return placed.repartitionById(n, F.col("__number")).drop("__key", "__number")


def layout_by_range(df: DataFrame, keys: Sequence[Column | str], n: int) -> DataFrame:
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def layout_by_expr(df: DataFrame, expr: Column, n: int) -> DataFrame:
    """Row goes to partition ``pmod(expr, n)``; a NULL value goes to partition 0."""
    pid = F.coalesce(F.pmod(expr, F.lit(n)), F.lit(0)).cast("int")
    return df.repartitionById(n, pid)


def resize(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """``n`` partitions; without ``shuffle`` partitions are only merged (can only shrink)."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def select_bucket(df: DataFrame, bucket: str, i) -> DataFrame:
    return df.where(F.col(bucket) == F.lit(i))


def collect_buckets(df: DataFrame, bucket: str, order: str, value: str) -> DataFrame:
    """One array per bucket with its values in ``order``."""
    items = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"),
                                                 F.col(value).alias("v"))))
    return df.groupBy(bucket).agg(F.transform(items, lambda x: x["v"]).alias("values"))


def layout_for_partitioned_write(df: DataFrame, folder_col: str, order_col: str,
                                 n: int | None = None) -> DataFrame:
    """Rows arranged for ``write.partitionBy(folder_col)``.

    Range partitioning on (folder value, a finer key) gives each task a contiguous run of
    folder values, so it writes few folders, while a large folder value is still split
    over several tasks. ``repartition(folder_col)`` would put a whole folder in one task;
    no repartition at all would make every task write a file into every folder. Without
    ``n`` the session's number of shuffle partitions applies.
    """
    keys = (folder_col, order_col)
    return df.repartitionByRange(n, *keys) if n else df.repartitionByRange(*keys)
