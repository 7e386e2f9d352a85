"""Exact nearest binary codes by multi-index hashing."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.components import save
from clicklens.session import job_folder
from clicklens.sources.tables import read_table

SEGMENTS, WIDTH = 4, 16


def sign_code(vector: str) -> Column:
    """A 64-bit code of the signs of a vector's numbers; missing ones count as 0, and 0 as not
    positive. In a vector of more than 64 numbers each bit stands for the sum of every 64th."""
    zero = F.lit(0).cast("long")
    rows = F.transform(F.sequence(F.lit(0), F.floor((F.size(vector) - 1) / 64).cast("int")),
                       lambda k: F.slice(vector, k * 64 + 1, F.lit(64)).cast("array<double>"))
    folded = F.aggregate(rows, F.array().cast("array<double>"), lambda a, b: F.zip_with(
        a, b, lambda x, y: F.coalesce(x, F.lit(0.0)) + F.coalesce(y, F.lit(0.0))))
    bits = F.transform(folded, lambda x, i: F.when(
        x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(zero))
    code = F.aggregate(bits, zero, lambda a, b: a.bitwiseOR(b))
    return F.when(F.col(vector).isNotNull(), code)


def _segment(code: Column, number: int) -> Column:
    return F.shiftrightunsigned(code, WIDTH * number).bitwiseAND(F.lit((1 << WIDTH) - 1))


def _masks(radius: int) -> Column:
    """All segment values with ``radius`` bits set, as one array."""
    return F.lit(np.array([m for m in range(1 << WIDTH) if m.bit_count() == radius], np.int64))


def _first_met(difference: Column, segment: Column, radius: int) -> Column:
    """Whether a pair of codes is met first by this segment at this radius, so that each pair
    comes up once in the whole search."""
    def later(number: int) -> Column:
        bits = F.bit_count(_segment(difference, number))
        return (bits > radius) | ((bits == radius) & (segment <= number))

    return reduce(Column.__and__, map(later, range(SEGMENTS)))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes of least Hamming distance to each query: ``query_id``, ``id``,
    ``distance`` and ``rank``; ties go to the smaller id.

    Both tables have ``id`` and a 64-bit ``code``. Codes are indexed by four segments of 16
    bits. Two codes that differ in fewer than 4 * (r + 1) bits have a segment that differs in
    at most r, so after a probe of all segments within radius r these are all found. The
    radius grows, for the queries that need it, until the k-th distance found is covered.

    Equal codes are searched once and expanded to their ``k`` smallest ids at the end, so
    copies cost nothing. Rows without an id or code are not found and find nothing. With
    fewer than ``k`` codes, all are returned.
    """
    folder = job_folder(codes.sparkSession, "code-search")
    codes = codes.where("id IS NOT NULL AND code IS NOT NULL").select("id", "code")
    queries = queries.where("id IS NOT NULL AND code IS NOT NULL").select(
        F.col("id").alias("query_id"), F.col("code").alias("wanted")).distinct()
    by_id = Window.partitionBy("code").orderBy("id")
    ids = save(codes.distinct().withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k)
               .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), folder, "codes")
    total = ids.agg(F.sum(F.size("ids"))).first()[0] or 0
    segments = F.array(*(F.struct(F.lit(j).alias("segment"), _segment(F.col("code"), j).alias("value"))
                         for j in range(SEGMENTS)))
    index = save(ids.select("code", F.size("ids").alias("n"), F.col("ids")[0].alias("least"),
                            F.inline(segments)), folder, "index")
    # ``reach``: the distance of the k-th code found so far; no code beyond it is of use.
    active = save(queries.select(F.col("wanted").alias("code")).distinct()
                  .withColumn("reach", F.lit(SEGMENTS * WIDTH)), folder, "wanted")
    found, done = None, []
    nearest = Window.partitionBy("wanted").orderBy("distance", "least")
    for radius in range(WIDTH + 1):
        probes = (active.select(F.col("code").alias("wanted"), "reach", F.inline(segments))
                  .withColumn("mask", F.explode(_masks(radius)))
                  .select("wanted", "reach", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value")))
        difference = F.col("wanted").bitwiseXOR(F.col("code"))
        # Probes are many more than their source's size tells, so they are never broadcast.
        new = (probes.hint("merge").join(index, ["segment", "value"])
               .where((F.bit_count(difference) <= F.col("reach"))
                      & _first_met(difference, F.col("segment"), radius))
               .select("wanted", "code", "n", "least", F.bit_count(difference).alias("distance")))
        if found is not None:
            new = new.unionByName(found.join(active.select(F.col("code").alias("wanted")), "wanted",
                                             "left_semi"))
        # The k smallest ids at a distance belong to the k codes with the smallest first ids.
        found = save(new.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k)
                     .drop("place"), folder, f"found-{radius}")
        covered = SEGMENTS * (radius + 1) - 1
        state = found.groupBy(F.col("wanted").alias("code")).agg(
            F.sum(F.when(F.col("distance") <= covered, F.col("n"))).alias("sure"),
            F.when(F.sum("n") >= k, F.max("distance")).alias("now"))
        state = save(active.join(state, "code", "left").select(
            "code", F.coalesce("now", "reach").alias("reach"),
            (F.coalesce("sure", F.lit(0)) >= min(k, total)).alias("ready")), folder, f"state-{radius}")
        done.append(found.join(state.where("ready").select(F.col("code").alias("wanted")), "wanted",
                               "left_semi"))
        active = state.where("NOT ready").drop("ready")
        if active.isEmpty():
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    place = F.row_number().over(Window.partitionBy("wanted").orderBy("distance", "id"))
    result = (result.join(ids, "code").select("wanted", "distance", F.explode("ids").alias("id"))
              .withColumn("rank", place).where(F.col("rank") <= k))
    return queries.join(result, "wanted").select("query_id", "id", "distance", "rank")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings closest in sign to every fiftieth one."""
    codes = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.where("id % 50 = 0"))
