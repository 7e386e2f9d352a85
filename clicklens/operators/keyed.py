"""Keyed aggregations whose result depends on a bucket of the rows (a partition, an hour).

Rules that in an RDD program depend on physical partitions are expressed on an explicit
``bucket`` column, so the result is the same however Spark partitions the data:

* ``fold_by_key``    - a start value added once per bucket that holds the key, plus the values
* ``combine_by_key`` - the first value of each bucket replaced by ``create(first)``
* ``aggregate_by_key`` - one rule inside a bucket, another across buckets

All are two levels of built-in aggregation: by (key, bucket) with map-side partial
aggregation, then by key over one small row per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_by_key(df: DataFrame, keys: Sequence[str], value: str, zero, bucket: str,
                out: str = "n") -> DataFrame:
    """Per key: the sum of ``value`` plus ``zero`` once for every bucket holding the key."""
    per_bucket = df.groupBy(*keys, bucket).agg(F.sum(value).alias("__s"))
    return per_bucket.groupBy(*keys).agg(
        (F.sum("__s") + F.lit(zero) * F.count(F.lit(1))).alias(out))


def combine_by_key(df: DataFrame, keys: Sequence[str], value: str, bucket: str, order: str,
                   create: Callable[[Column], Column], out: str = "n") -> DataFrame:
    """Per key: in each bucket the first value (by ``order``) counts as ``create(first)``.

    Buckets are then summed. With ``value`` 1 and ``create = lambda v: v + 4`` every bucket's
    first occurrence counts 5.
    """
    per_bucket = df.groupBy(*keys, bucket).agg(
        F.sum(value).alias("__s"), F.min_by(value, order).alias("__first"))
    combined = F.col("__s") - F.col("__first") + create(F.col("__first"))
    return per_bucket.groupBy(*keys).agg(F.sum(combined).alias(out))


def aggregate_by_key(df: DataFrame, keys: Sequence[str], bucket: str, inner: Column,
                     sep: str = "", out: str = "value") -> DataFrame:
    """Per key: ``inner`` (a string aggregate) per bucket, joined across buckets in bucket order.

    The per-key string holds one part per bucket, so its size is bounded by the number of
    buckets, not by the number of rows.
    """
    per_bucket = df.groupBy(*keys, bucket).agg(inner.cast("string").alias("__part"))
    parts = F.array_sort(F.collect_list(F.struct(F.col(bucket).alias("b"),
                                                 F.col("__part").alias("p"))))
    return per_bucket.groupBy(*keys).agg(
        F.array_join(F.transform(parts, lambda x: x["p"]), sep).alias(out))


def group_by_expr(df: DataFrame, key: Column, value: str, key_name: str = "key",
                  out: str = "values") -> DataFrame:
    """Members per computed key, sorted ascending (``groupBy(f)``)."""
    return df.groupBy(key.alias(key_name)).agg(F.sort_array(F.collect_list(value)).alias(out))


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str,
            right_value: str) -> DataFrame:
    """Every key of either side with the sorted value lists of both; a missing side is empty.
    NULL values are kept and come first."""
    tagged = (left.select(key, F.lit(0).alias("__side"), F.col(left_value).alias("__v"))
              .unionByName(right.select(key, F.lit(1).alias("__side"),
                                        F.col(right_value).alias("__v"))))
    def side(number: int) -> Column:
        value = F.when(F.col("__side") == number, F.struct("__v"))
        return F.transform(F.sort_array(F.collect_list(value)), lambda x: x["__v"])

    return tagged.groupBy(key).agg(side(0).alias("left"), side(1).alias("right"))
