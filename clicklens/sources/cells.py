"""Wide-column cell tables: one row per (row key, family, qualifier) cell with a version.

``to_cells`` flattens ordinary rows into cells. ``upsert_cells`` merges a batch of puts
into a stored cell table: a put replaces only its own cell, and only when its version is
at least as new (on equal versions the value sorting last wins).

The store is kept in hash buckets of the row key, as a versioned table (``sources.versions``).
An upsert reads and rewrites only the buckets the batch touches, into new files, so its cost
follows the batch, not the store, and a job killed midway leaves the store as it was. Choose
``buckets`` when the store is created so that one bucket holds about a gigabyte: the default
of 16 suits small stores; a store of many terabytes wants thousands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.indexing import with_next
from clicklens.operators.layout import layout_for_partitioned_write
from clicklens.sources.versions import VersionedTable

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
CELL_SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"


def to_cells(df: DataFrame, row_key: str, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """One cell per non-NULL value: row_key, family, qualifier, value as text, and
    ``line`` = ``row_key:family:qualifier:value``."""
    stacked = df.select(
        F.col(row_key).cast("string").alias("row_key"),
        F.explode(F.array(*[F.struct(F.lit(q).alias("qualifier"),
                                     F.col(q).cast("string").alias("value"))
                            for q in qualifiers])).alias("cell"))
    cells = (stacked.select("row_key", F.lit(family).alias("family"), "cell.qualifier",
                            "cell.value")
             .where(F.col("value").isNotNull()))
    return cells.withColumn("line", F.concat_ws(":", "row_key", "family", "qualifier", "value"))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("row_key"), F.lit(buckets)).cast("int")


def _spread_buckets(cells: DataFrame) -> DataFrame:
    """Range-partition on (bucket, row_key): few bucket folders per task, and a large
    bucket is written by several tasks."""
    return layout_for_partitioned_write(cells, "bucket", "row_key")


def latest_cells(puts: DataFrame) -> DataFrame:
    """The newest put of every cell (equal versions: the value sorting last)."""
    newest = F.max(F.struct("version", "value"))
    return (puts.groupBy("row_key", "family", "qualifier").agg(newest.alias("__n"))
            .select("row_key", "family", "qualifier", "__n.value", "__n.version"))


def _store(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, "bucket", CELL_SCHEMA + ", buckets int")


def _with_bucket(cells: DataFrame, buckets: int) -> DataFrame:
    return cells.withColumn("bucket", _bucket(buckets)).withColumn("buckets", F.lit(buckets))


def write_cell_store(spark: SparkSession, cells: DataFrame, path: str, buckets: int = 16) -> str:
    """Create (or replace) a cell store holding the newest put of every cell."""
    _store(spark, path).replace(_spread_buckets(_with_bucket(latest_cells(cells.select(*CELL_COLUMNS)), buckets)))
    return path


def read_cell_store(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The cells as they are now, or as of an earlier version of the store."""
    return _store(spark, path).read(version=version).select(*CELL_COLUMNS)


def upsert_cells(spark: SparkSession, path: str, puts: DataFrame, buckets: int = 16) -> int:
    """Merge ``puts`` into the store at ``path``; returns the number of touched buckets.

    A store that exists keeps the number of buckets it was created with.
    """
    store = _store(spark, path)
    stored = store.read().select("buckets").first()
    buckets = stored["buckets"] if stored else buckets
    batch = _with_bucket(latest_cells(puts.select(*CELL_COLUMNS)), buckets)
    # The touched buckets, a short list, say which folders to read.
    touched = [row["bucket"] for row in batch.select("bucket").distinct().collect()]
    if touched:
        merged = latest_cells(store.read(touched).select(*CELL_COLUMNS).unionByName(batch.select(*CELL_COLUMNS)))
        store.replace(_spread_buckets(_with_bucket(merged, buckets)), touched)
    return len(touched)


def cell_history(puts: DataFrame, period: int = 86_400_000) -> DataFrame:
    """Every value a cell has had: ``value``, ``valid_from`` and ``valid_to``, the version at which
    the next value took its place (NULL for the present one).

    Of puts with one version, the value sorting last counts. A version that repeats the value
    before it starts no new period. A cell with very many versions is sorted in parts of
    ``period`` versions (a day of milliseconds), each by another task.
    """
    cell = ["row_key", "family", "qualifier"]
    values = puts.groupBy(*cell, "version").agg(F.max("value").alias("value"))
    # Backwards in time, the next row is the value before.
    part = F.floor(F.col("version") / period)
    changes = with_next(values, cell, -part, [F.desc("version")], {"before": "value", "since": "version"}).where(
        F.col("since").isNull() | ~F.col("value").eqNullSafe(F.col("before")))
    return (with_next(changes.select(*cell, "value", "version"), cell, part, ["version"], {"valid_to": "version"})
            .select(*cell, "value", F.col("version").alias("valid_from"), "valid_to"))
