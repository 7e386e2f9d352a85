"""Idempotent micro-batch sinks and readers for the streaming jobs.

Every streaming job writes through ``foreachBatch``. Each micro-batch is a folder of its own,
named after its id, so when Spark replays a micro-batch after a failure (same id, same input)
the replay replaces its own output instead of adding to it: together with the checkpoint this
gives exactly-once results.

Folders are merged as they add up: eight batches become one folder, eight of those the next,
and so on. A reader opens only the folders that cover all batches between them, at most seven
of each size, so reading doesn't slow down as a stream gets older, and every row is rewritten
only once per size.

Two kinds of output are written:

* **partial counts** - stateless: a micro-batch's counts per (window, word). The result
  is their sum over all batches, so lines arriving any time later still count and no
  window state has to be kept in memory;
* **state updates** - from a stateful aggregation in update mode: the new totals of the
  keys a batch changed. Totals only grow, so the result is the largest total per key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.sources.storage import Storage

#: So many folders of one size are merged into one of the next size.
FAN_IN = 8

Merge = Callable[[DataFrame], DataFrame]


def _covering(names: Sequence[str]) -> list[tuple[int, int]]:
    """The fewest folders that hold every batch once, as (first batch, last batch)."""
    spans = sorted((tuple(int(part) for part in name.split("-")[1:]) for name in names
                    if name.startswith("batches-")), key=lambda span: (span[0], -span[1]))
    found: list[tuple[int, int]] = []
    for first, last in spans:
        if not found or first > found[-1][1]:
            found.append((first, last))
    return found


def _folder(path: str, first: int, last: int) -> str:
    return f"{path}/batches-{first:012d}-{last:012d}"


def current_folders(spark: SparkSession, path: str, before: float = math.inf) -> list[str]:
    """The folders of a sink that make up its present contents, or those of the batches up to
    the one with the id ``before``, which must be the latest or the next one.

    Any others there have been merged into these. A running job deletes those that it wrote
    itself; what an earlier run left can be deleted at any time when nobody reads it.
    """
    storage = Storage(spark, path)
    whole = [name for name in storage.names(path) if storage.exists(f"{path}/{name}/_SUCCESS")]
    return [_folder(path, *span) for span in _covering(whole) if span[1] < before]


class BatchSink:
    """A ``foreachBatch`` function that writes ``transform(batch)`` to the sink at ``path``.

    ``merge`` adds up the rows of several batches, for instance their counts per key; without
    it they are only put together.
    """

    def __init__(self, path: str, transform: Merge | None = None, merge: Merge | None = None):
        self.path, self.transform, self.merge = path, transform, merge
        self.made: set[str] = set()
        self.replaced: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Batches before this one are final: Spark won't replay them.
        self._merge_before(spark, batch_id)
        rows = self.transform(batch) if self.transform else batch
        self._write(rows, batch_id, batch_id)

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        folder = _folder(self.path, first, last)
        rows.write.mode("overwrite").parquet(folder)
        self.made.add(folder)

    def _merge_before(self, spark: SparkSession, batch_id: int) -> None:
        storage = Storage(spark, self.path)
        whole = [name for name in storage.names(self.path) if storage.exists(f"{self.path}/{name}/_SUCCESS")]
        spans = [span for span in _covering(whole) if span[1] < batch_id]
        replaced: list[str] = []
        while len(spans) >= FAN_IN:
            last = spans[-FAN_IN:]
            if len({round(math.log(b - a + 1, FAN_IN)) for a, b in last}) > 1:
                break
            folders = [_folder(self.path, *span) for span in last]
            rows = spark.read.parquet(*folders)
            self._write(self.merge(rows) if self.merge else rows, last[0][0], last[-1][1])
            replaced += [folder for folder in folders if folder in self.made]
            spans = [*spans[:-FAN_IN], (last[0][0], last[-1][1])]
        if replaced:
            # Readers may still be busy with these; what the last merges replaced is free.
            for folder in self.replaced:
                storage.delete(folder)
                self.made.remove(folder)
            self.replaced = replaced


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """Every row written to a sink."""
    return spark.read.parquet(*current_folders(spark, path))


def add_up(keys: Sequence[str], counts: Sequence[str]) -> Merge:
    """Merge partial counts: their sum per key."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def take_latest(keys: Sequence[str], totals: Sequence[str]) -> Merge:
    """Merge state updates: the largest total per key."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.max(c).cast("bigint").alias(c) for c in totals])


def merged_counts(spark: SparkSession, path: str, keys: Sequence[str], counts: Sequence[str]
                  ) -> DataFrame:
    """Final counts from a sink of partial counts: the sum over batches per key."""
    return add_up(keys, counts)(read_sink(spark, path))


def latest_totals(spark: SparkSession, path: str, keys: Sequence[str], totals: Sequence[str]
                  ) -> DataFrame:
    """Final totals from a sink of state updates: the largest total per key."""
    return take_latest(keys, totals)(read_sink(spark, path))


def drain_and_stop(query: StreamingQuery) -> None:
    """Stop a running query gracefully: process everything that has arrived, then stop.

    Progress is in the query's checkpoint, so starting the same query again later
    processes only files that arrived after the stop.
    """
    query.processAllAvailable()
    query.stop()
