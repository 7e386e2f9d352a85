"""Near-duplicate documents by circulant MinHash with exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from clicklens.llm.components import components, save
from clicklens.llm.words import Words, distinct, mix, shingles, slices, sums, text_bytes
from clicklens.session import job_folder
from clicklens.sources.tables import read_table

_FIRST = np.uint64(0xD1B54A32D192ED03)
CENTRES = 3
SAMPLES = 16


def banding(percent: int, size: int = 128, miss: float = 1e-5) -> tuple[int, int]:
    """Bands and rows per band that miss a pair at the threshold with chance ``miss`` at most,
    with as many rows as a signature of ``size`` values allows."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** rows))
        if bands * rows <= size:
            return bands, rows
    raise ValueError(f"no banding of {size} values finds pairs at {percent} %")


def band_hashes(values: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band and non-empty set.

    All signature values come from two permutations of the 64-bit integers: the first
    scatters the elements, the second is applied to them shifted by 0, 1, 2, ... around the
    circle; the smallest image under each shift is one value of the signature.
    """
    scattered = mix(values ^ _FIRST)
    first = offsets[:-1][np.diff(offsets) > 0]
    out = np.empty((bands, len(first)), np.uint64)
    for band in range(bands):
        joined = np.full(len(first), np.uint64(band))
        for shift in range(band * rows, (band + 1) * rows):
            joined = mix(joined * _FIRST
                         + np.minimum.reduceat(mix(scattered + np.uint64(shift)), first))
        out[band] = joined
    return out


def _sets(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, _, data, starts in slices(*text_bytes(column), most=1 << 19):
        yield distinct(*shingles(Words(data, starts, lower=True), width))


def _describe(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """Size, digest and band hashes of each text's set of shingles."""
    schema = StructType([docs.schema["id"], StructField("n", LongType()),
                         StructField("digest", BinaryType()),
                         StructField("bands", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for values, offsets in _sets(batch.column("text"), width):
                size = np.diff(offsets)
                digest = np.stack([sums(mix(values), offsets), sums(mix(values ^ _FIRST), offsets),
                                   size.astype(np.uint64)], axis=1)
                hashes = (band_hashes(values, offsets, bands, rows).T.copy() if len(values)
                          else np.zeros((0, bands), np.uint64))
                ends = np.concatenate([[0], np.cumsum((size > 0) * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(done, len(size)), pa.array(size, pa.int64()),
                    pa.array([row.tobytes() for row in digest], pa.binary()),
                    pa.ListArray.from_arrays(ends, pa.array(hashes.ravel().view(np.int64)))],
                    names=schema.names)
                done += len(size)

    return docs.mapInArrow(run, schema)


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    schema = StructType([docs.schema["id"], StructField("shingles", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for values, offsets in _sets(batch.column("text"), width):
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(done, len(offsets) - 1),
                    pa.ListArray.from_arrays(offsets.astype(np.int32),
                                             pa.array(values.view(np.int64)))], names=schema.names)
                done += len(offsets) - 1

    return docs.mapInArrow(run, schema)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y")).cast("long")
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", common.alias("common"),
                    (F.size("x") + F.size("y") - common).alias("all"))
            .where(100 * F.col("common") >= percent * F.col("all")).select("a", "b"))


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles, as ``band``, by which a set can meet all sets similar to it, and how many
    of its shingles lie ``ahead`` in the order: this one and all that others may share.

    With the shingles of all sets in one order, similar sets share one of their first ones:
    of ``n``, as many as may be missing from the other set, and one more. The rarest come
    first, so a set with many shingles of its own meets no other and drops out.
    """
    shingles = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("band"))
    shared = shingles.groupBy("band").agg(F.count("*").alias("uses")).where("uses > 1")
    first = F.expr(f"n - ceil(n * {percent} / 100) + 1 - (n - size(found))").cast("int")
    return (shingles.join(shared, "band").groupBy("id", "n")
            .agg(F.sort_array(F.collect_list(F.struct("uses", "band"))).alias("found"))
            .withColumn("first", first).where("first > 0")
            .select("id", F.col("n").cast("long").alias("n"), F.size("found").alias("known"),
                    F.posexplode(F.slice("found", F.lit(1), F.col("first"))["band"])
                    .alias("place", "band"))
            .select("id", "n", "band", (F.col("known") - F.col("place")).alias("ahead")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their sets of word shingles.

    Words are taken in lower case (A-Z only); documents are linked when at least ``percent``
    of all shingles of ``width`` words that either has are in both. Returns ``key``,
    ``n_shingles`` and ``component_id``, the smallest key that a chain of links reaches.

    Texts with equal sets are one node, whatever their number. Nodes that share a band of
    their signatures are candidates, and every link is confirmed on the full sets. A band's
    nodes are first compared with one of them, then those outside its main component with a
    few more, which joins nearly all of a large group. At the end, nodes that are still in
    different components are compared if they share one of their rarest shingles, as all
    similar sets do, so that no link between components is lost. Pairs inside a component
    are not looked at.

    A text of fewer words, but at least one, has one shingle of all its words. A null, empty
    or blank text has none and is linked with nothing. Repeated rows come back as often as
    they are given, an empty table gives no rows and other columns are ignored.
    """
    folder = job_folder(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    described = save(_describe(docs, width, *banding(percent)), folder, "described")
    classes = save(described.where("n > 0").groupBy("digest")
                   .agg(F.min("id").alias("id"), F.first("n").alias("n"),
                        F.first("bands").alias("bands")), folder, "classes")
    members = classes.select("id", "n", F.explode("bands").alias("band"))
    order = F.struct(F.xxhash64("id", F.pmod("band", F.lit(CENTRES))), "id", "n")
    centres = (members.groupBy("band").agg(F.min(order).alias("centre"), F.count("*").alias("size"))
               .where("size > 1").select("band", F.col("centre.id").alias("centre"),
                                         F.col("centre.n").alias("centre_n")))
    members = save(members.join(centres, "band"), folder, "members")
    shared = members.select("id").distinct()
    sets = save(_full_sets(docs.join(shared, "id", "left_semi").dropDuplicates(["id"]), width),
                folder, "sets")

    def pairs(found: DataFrame, one: str, other: str, n: str, m: str) -> DataFrame:
        fits = (f"{one} <> {other} AND 100 * least({n}, {m}) >= {percent} * greatest({n}, {m})")
        return found.where(fits).select(F.least(one, other).alias("a"),
                                        F.greatest(one, other).alias("b")).distinct()

    def placed(members: DataFrame, joined: DataFrame, name: str) -> DataFrame:
        """The nodes of bands that still hold several components, with the ``main`` one, which
        has most of the band's nodes."""
        own = members.join(joined, "id", "left").withColumn(
            "component", F.coalesce("component", "id"))
        main = (own.groupBy("band", "component").agg(F.count("*").alias("nodes")).groupBy("band")
                .agg(F.max_by("component", F.struct("nodes", "component")).alias("main"),
                     F.count("*").alias("components")).where("components > 1"))
        return save(own.join(main, "band"), folder, name)

    links = save(_confirmed(pairs(members, "id", "centre", "n", "centre_n"), sets, percent),
                 folder, "links")
    own = placed(members, components(links, f"{folder}/first"), "placed-first")
    order = F.struct(F.xxhash64("id", "band"), "id", "n")
    samples = (own.where("component = main").groupBy("band", F.pmod(F.xxhash64("id"), F.lit(SAMPLES)))
               .agg(F.min(order).alias("sample"))
               .select("band", F.col("sample.id").alias("other"), F.col("sample.n").alias("other_n")))
    more = _confirmed(pairs(own.where("component <> main").join(samples, "band"), "id", "other", "n",
                            "other_n"), sets, percent)
    links = links.unionByName(save(more, folder, "more-links"))

    joined = components(links, f"{folder}/second")
    own = placed(members, joined, "placed-second")
    left = save(_rarest(sets.join(own.select("id").distinct(), "id", "left_semi"), percent),
                folder, "rarest")
    own = placed(left, joined, "placed-third")
    apart = own.where("component <> main").select(
        "band", F.col("id").alias("other"), F.col("n").alias("other_n"),
        F.col("component").alias("other_component"), F.col("ahead").alias("other_ahead"))
    # The first shingle that similar sets share has all their common ones ahead.
    across = own.join(apart, "band").where(
        "component <> other_component AND (100 + {0}) * least(ahead, other_ahead) "
        ">= {0} * (n + other_n)".format(percent))
    rest = _confirmed(pairs(across, "id", "other", "n", "other_n"), sets, percent)
    joined = components(links.unionByName(save(rest, folder, "last-links")), f"{folder}/last")

    known = classes.select("digest", F.col("id").alias("class")).join(
        joined.withColumnRenamed("id", "class"), "class", "left")
    return (described.select("id", "n", "digest").join(known, "digest", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "class", "id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep:
    runs of three words, similar from 85 percent."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"), width=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
