"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.session import job_folder


def save(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to the job's shared folder and read it back: later steps neither repeat
    its work nor depend on the executors that did it."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def components(links: DataFrame, folder: str | None = None) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in links ``(a, b)``.

    Alternates two star contractions: each id hands its larger neighbours to its smallest
    one, then its smaller neighbours. The number of rounds grows with the logarithm of the
    longest chain, and no step gathers the neighbours of an id in one task.
    """
    folder = folder or job_folder(links.sparkSession, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                         F.least("a", "b").alias("v")).distinct()
    edges, before = save(edges, folder, "round-0"), None
    for number in range(1, 100):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct())
        large = save(large, folder, f"round-{number}-large")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"),
                                                              F.col("m").alias("v"))
        edges = save(small.unionByName(least.withColumnRenamed("m", "v")).distinct(),
                     folder, f"round-{number}")
        state = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
