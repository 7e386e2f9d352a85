"""Gap-free row positions in a global order, and pairing tables by position.

An unpartitioned ``row_number()`` would move every row into one task. Instead:

1. range-partition the rows on the order (plus a random tie-break so that many equal
   keys still spread over several partitions) and sort inside each partition;
2. ``checkpoint()`` the result to the shared checkpoint folder. Range bounds are
   sampled, so two evaluations of the same plan may cut partitions differently; the
   checkpoint fixes one layout and also cuts the lineage;
3. count rows per partition (one small row per partition), turn the counts into start
   offsets with a running sum, and broadcast them - one row per range, and a range is
   about one input split, so even a 100 TB table gives well under a million rows;
4. a row's position is its partition's offset plus its rank inside the partition, read
   from ``monotonically_increasing_id`` (partition index in the upper bits).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.session import ensure_checkpoint_dir


def _order_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_index(df: DataFrame, order: Sequence[Column | str], index_col: str = "idx",
               partitions: int | None = None, seed: int = 7) -> DataFrame:
    """``df`` plus ``index_col``: 0-based, gap-free positions in ``order``.

    Rows equal in ``order`` take consecutive positions in an arbitrary order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # The shuffle setting says how many ranges there are; raise it with the table's size, so
    # that a range stays small enough to be sorted by one task.
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _order_cols(order) + [F.col("__tie")]
    ordered = (df.withColumn("__tie", F.rand(seed))
               .repartitionByRange(n, *keys)
               .sortWithinPartitions(*keys)
               .checkpoint(eager=True))
    tagged = (ordered.withColumn("__part", F.spark_partition_id())
              .withColumn("__mono", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        F.coalesce(F.sum("__size").over(Window.orderBy("__part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"))
    local = F.col("__mono") - F.shiftleft(F.col("__part").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "__part")
            .withColumn(index_col, F.col("__offset") + local)
            .drop("__part", "__mono", "__offset", "__tie"))


def position_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                    pos_col: str = "pos") -> DataFrame:
    """0-based position of each row inside its key group, in ``order``.

    Computed as global position minus the group's first position, so a large group
    is spread over many tasks instead of being sorted in one.
    """
    indexed = with_index(df, [*keys, *order], "__idx")
    names = [f"__key{i}" for i in range(len(keys))]
    starts = (indexed.groupBy(*(F.col(k).alias(name) for k, name in zip(keys, names)))
              .agg(F.min("__idx").alias("__start")))
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(name)) for k, name in zip(keys, names)))
    return (indexed.join(starts, same)
            .withColumn(pos_col, F.col("__idx") - F.col("__start"))
            .drop("__idx", "__start", *names))


def with_next(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column | str],
              values: dict[str, str]) -> DataFrame:
    """``df`` plus columns of the row that follows in ``order`` within the same ``keys``.

    ``values`` names each new column and the one it takes; they are NULL on the last row of a
    group. ``bucket`` must rise with ``order``, for instance the hour of its time column: it cuts
    a large group into parts that different tasks sort, in one pass over the rows. Only the first
    row of each part is then handed to the part before it.
    """
    part = Window.partitionBy(*keys, "__bucket").orderBy(*_order_cols(order))
    own = F.struct(*(F.col(source).alias(name) for name, source in values.items()))
    # Both uses of these rows need the same columns, so that Spark shuffles them once.
    rows = (df.withColumn("__bucket", bucket).withColumn("__own", own)
            .withColumn("__next", F.lead("__own").over(part))
            .withColumn("__previous", F.lag("__own").over(part)))
    group = Window.partitionBy(*(f"__{k}" for k in keys)).orderBy("__later")
    firsts = rows.where(F.col("__previous").isNull()).select(
        *(F.col(k).alias(f"__{k}") for k in keys), F.col("__bucket").alias("__later"),
        F.col("__own").alias("__first"))
    firsts = firsts.select("*", F.lag("__later").over(group).alias("__earlier"),
                           F.row_number().over(group).alias("__number")).where("__number > 1")
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys),
                  F.col("__bucket").eqNullSafe(F.col("__earlier")))
    found = F.coalesce("__next", "__first")
    return (rows.join(firsts, same, "left")
            .select(*df.columns, *(found[name].alias(name) for name in values)))


def zip_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[Column | str],
                    right_order: Sequence[Column | str], left_value: str, right_value: str,
                    pos_col: str = "pos", strict: bool = True) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` (``zip``).

    With ``strict`` the tables must have equal sizes; a missing partner raises an error.
    """
    a = with_index(left, left_order, pos_col).select(pos_col, F.col(left_value).alias("__l"))
    b = with_index(right, right_order, pos_col).select(pos_col, F.col(right_value).alias("__r"))
    paired = a.join(b, pos_col, "full")
    lval, rval = F.col("__l"), F.col("__r")
    if strict:
        gap = F.raise_error(F.lit("zip: the tables have different sizes"))
        lval = F.when(F.col("__r").isNull(), gap).otherwise(lval)
        rval = F.when(F.col("__l").isNull(), gap).otherwise(rval)
    return paired.select(pos_col, lval.alias(left_value), rval.alias(right_value))
