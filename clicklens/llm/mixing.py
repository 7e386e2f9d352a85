"""Mixing documents of many sources to target weights, with DataFrame functions only."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.components import save
from clicklens.session import job_folder
from clicklens.sources.tables import read_table


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float
                   ) -> DataFrame:
    """``part`` (number by code point, null last) and ``target`` of each source.

    The targets are ``share`` times all sizes, dealt by weight; no source gives more than
    ``most`` times its ``source_size`` and the others share what it can't give. Filling
    sources in the order in which they run out, the level that the rest can keep is the
    highest one met. The table has one row per source.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod("part", F.lit(len(weights))) + 1)
    limit = F.col("source_size") * float(most)
    by_level = Window.orderBy(limit / F.col("weight"), "part")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (sources.withColumn("part", number).withColumn("weight", weight)
            .withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("part", "source", "source_size",
                    F.least(limit, F.col("weight") * F.col("level")).alias("target")))


def _drawn(quota: Column, needed: Column, left: Column, *seed: Column) -> Column:
    """How many of ``quota`` blocks fall into the first half of a split that still takes
    ``needed`` of the ``left`` ones: a hypergeometric draw, block by block."""
    def step(state: Column, number: Column) -> Column:
        chance = F.pmod(F.xxhash64(*seed, number), F.lit(1 << 53)) / float(1 << 53)
        hit = (chance * state["left"] < state["needed"]).cast("long")
        return F.struct((state["needed"] - hit).alias("needed"), (state["left"] - 1).alias("left"))

    start = F.struct(needed.alias("needed"), left.alias("left"))
    return needed - F.aggregate(F.sequence(F.lit(1).cast("long"), quota), start, step)["needed"]


def _halves(nodes: DataFrame, seed: Column) -> DataFrame:
    """Both halves of every node ``shard`` with quotas ``q``, numbered in order."""
    total = F.aggregate("q", F.lit(0).cast("long"), lambda a, q: a + q["n"])
    start = F.struct(F.floor(total / 2).cast("long").alias("needed"), total.alias("left"),
                     F.expr("cast(array() as array<bigint>)").alias("out"))

    def step(state: Column, q: Column) -> Column:
        taken = _drawn(q["n"], state["needed"], state["left"], seed, F.col("shard"), q["part"])
        return F.struct((state["needed"] - taken).alias("needed"), (state["left"] - q["n"]).alias("left"),
                        F.array_append(state["out"], taken).alias("out"))

    def quota(q: Column, n: Column) -> Column:
        return F.struct(q["part"].alias("part"), n.alias("n"))

    split = nodes.withColumn("taken", F.aggregate("q", start, step)["out"])
    first = F.zip_with("q", "taken", lambda q, n: quota(q, n))
    second = F.zip_with("q", "taken", lambda q, n: quota(q, q["n"] - n))
    halves = F.array(*(F.struct((F.col("shard") * 2 + side).alias("shard"),
                                F.filter(part, lambda q: q["n"] > 0).alias("q"))
                       for side, part in enumerate((first, second))))
    return split.select(F.inline(halves)).where(F.size("q") > 0)


def split_quotas(quotas: DataFrame, depth: int, seed: int) -> DataFrame:
    """Deal the ``n`` blocks of every ``part`` to 2**depth shards of equal size.

    A tree splits all quotas in two, level by level; each split is a multivariate
    hypergeometric draw, as if the blocks had been shuffled and cut in the middle. Only the
    numbers of blocks are kept, one per source and node.
    """
    nodes = (quotas.where("n > 0").agg(F.sort_array(F.collect_list(F.struct("part", "n"))).alias("q"))
             .select(F.lit(0).cast("long").alias("shard"), "q"))
    for level in range(depth):
        nodes = _halves(nodes, F.lit(seed + 1000 * level))
    return nodes.select("shard", F.inline("q"))


def allocate(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
             weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
             block: int = 1 << 16, shard: int = 1 << 23, seed: int = 17) -> DataFrame:
    """Which documents a mix takes, how often, and into which output shards.

    Returns ``key``, ``size``, ``source_size``, ``target`` and ``shards``, an array with the
    shard of each time that the document is taken. The documents of a source are dealt by
    hash to blocks of about ``block`` units of size. In a hashed order, so many blocks are
    taken as fit the source's target; of the last one, single documents, the last of which
    is the one that comes closest. A splitting tree deals the blocks to shards of about
    ``shard`` units, so that every shard holds the sources in their proportions.

    Null sources are one source and come last. Documents of size 0 have no shards if their
    block has none. Rows with equal keys are taken alike. An empty table gives no rows.
    """
    folder = job_folder(docs.sparkSession, "mixing")
    rows = save(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                            size.cast("long").alias("size")), folder, "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = save(source_targets(sources, weights, share, most), folder, "targets")
    full = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rows = (rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "key"),
                                        F.greatest(F.ceil(F.col("source_size") / block), F.lit(1))))
            .select("key", "part", "block", "size", "source_size", "target"))
    in_order = Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed), "part", "block"), "block")
    blocks = (rows.groupBy("part", "block").agg(
                  F.sum("size").alias("block_size"), F.first("source_size").alias("source_size"),
                  F.first("target").alias("target"))
              .withColumn("full", full).withColumn("end", F.sum("block_size").over(in_order))
              .withColumn("room", F.col("target") - F.col("full") * F.col("source_size")
                          - F.col("end") + F.col("block_size"))
              .withColumn("partly", (F.col("room") > 0) & (F.col("room") < F.col("block_size")))
              .withColumn("times", (F.col("full") + (F.col("room") > 0).cast("long")).cast("int"))
              .select("part", "block", "room", "partly", "times"))
    blocks = save(blocks, folder, "blocks")

    draws = blocks.where("times > 0").select(
        "part", "block", F.explode(F.sequence(F.lit(1), "times")).alias("time"))
    draws = draws.withColumn("draw", F.row_number().over(
        Window.partitionBy("part").orderBy("time", F.xxhash64(F.lit(seed + 1), "part", "block"), "block")))
    wanted = targets.agg(F.sum("target")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(wanted / shard, 1))))
    quotas = save(split_quotas(draws.groupBy("part").agg(F.count("*").alias("n")), depth, seed),
                  folder, "quotas")
    last = F.sum("n").over(Window.partitionBy("part").orderBy("shard"))
    dealt = (quotas.withColumn("last", last)
             .select("part", "shard", F.explode(F.sequence(F.col("last") - F.col("n") + 1, "last"))
                     .alias("draw")))
    shards = (draws.join(dealt, ["part", "draw"]).groupBy("part", "block")
              .agg(F.sort_array(F.collect_list(F.struct("time", "shard"))).alias("dealt"))
              .select("part", "block", F.col("dealt.shard").alias("shards")))
    blocks = save(blocks.join(shards, ["part", "block"], "left"), folder, "dealt")

    rows = rows.join(blocks, ["part", "block"])
    none = F.expr("cast(array() as array<bigint>)")
    whole = rows.where(~F.col("partly")).withColumn("taken", F.col("times"))
    by_hash = Window.partitionBy("part", "block").orderBy(F.xxhash64(F.lit(seed + 2), "key"), "key")
    one = Window.partitionBy("part", "block")
    cut = (rows.where("partly").withColumn("end", F.sum("size").over(by_hash.rowsBetween(
               Window.unboundedPreceding, Window.currentRow)))
           .withColumn("fits", F.col("end") <= F.col("room"))
           .withColumn("gap", F.col("room") - F.coalesce(
               F.max(F.when(F.col("fits"), F.col("end"))).over(one), F.lit(0)))
           .withColumn("miss", F.when(~F.col("fits"), F.abs(F.col("size") - F.col("gap"))))
           .withColumn("close", F.row_number().over(one.orderBy(F.asc_nulls_last("miss"), "key")))
           .withColumn("taken", F.col("times") - 1 + (F.col("fits") | (
               (F.col("close") == 1) & F.coalesce(F.col("miss") < F.col("gap"), F.lit(False)))).cast("int")))
    columns = [F.col("key").alias(key), "size", "source_size", "target",
               F.when(F.col("taken") > 0, F.slice("shards", F.lit(1), F.col("taken")))
               .otherwise(none).alias("shards")]
    return whole.select(columns).unionByName(cut.select(columns))


def mix(docs: DataFrame, size: Column, key: str = "doc_id", **options) -> DataFrame:
    """The rows of the mix, with all columns of ``docs``: each document as often as
    :func:`allocate` takes it, in the order of the shards and shuffled inside each."""
    taken = allocate(docs, size, key, **options).select(
        F.col(key).alias("_taken"), F.col("shards").alias("_shards")).dropDuplicates(["_taken"])
    mixed = (docs.join(taken, F.col(key).eqNullSafe(F.col("_taken")))
             .withColumn("_shard", F.explode("_shards")))
    return (mixed.repartition("_shard").sortWithinPartitions("_shard", F.xxhash64("_shard", key))
            .select(*(docs[c] for c in docs.columns)))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each, repeats counted."""
    docs = read_table(spark, tables_dir, "documents")
    return allocate(docs, word_count("text")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"),
        "shards")
