"""Hard negatives for embedding training, found by a vertical scan of the vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.components import save
from clicklens.session import job_folder

BLOCKS = "ids binary, labels binary, columns array<binary>"
FOUND = "anchor long, positive long, id long, score long"
STEP = 8
LOWEST = np.iinfo(np.int64).min


def _to_blocks(rows: int):
    """Turn rows ``(id, label, vector)`` into blocks with a column per dimension."""

    def block(table: pa.Table) -> pa.RecordBatch:
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        order = np.lexsort((ids, labels))
        vectors = table["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        columns = np.zeros((int(lengths.max()), len(ids)), np.int64)
        row = np.repeat(np.arange(len(ids)), lengths)
        place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        columns[place, row] = vectors.flatten().to_numpy()
        columns = columns[:, order]
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[order].tobytes()], pa.binary()), pa.array([labels[order].tobytes()], pa.binary()),
             pa.array([[column.tobytes() for column in columns]], pa.list_(pa.binary()))],
            names=["ids", "labels", "columns"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                n += len(batch)
            if n >= rows:
                yield block(pa.Table.from_batches(held))
                held, n = [], 0
        if held:
            yield block(pa.Table.from_batches(held))

    return run


class Block:
    """Some vectors by dimension, sorted by label and id, with the limits of each dimension."""

    def __init__(self, ids: bytes, labels: bytes, columns: list[bytes], dimensions: int):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.columns = np.zeros((dimensions, len(self.ids)), np.int64)
        for k, column in enumerate(columns[:dimensions]):
            self.columns[k] = np.frombuffer(column, np.int64)
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)
        # Doubles are exact, and faster, as long as no sum can pass 2**53.
        self.reach = np.abs(np.stack([self.least, self.most]).astype(float)).max(axis=0)
        self.doubles = self.columns.astype(float)

    def of_label(self, label: int) -> tuple[int, int]:
        return tuple(np.searchsorted(self.labels, [label, label + 1]).tolist())

    def scan(self, anchor: np.ndarray, rows: np.ndarray, low: int, high: int | None, best: int | None
             ) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` whose product with ``anchor`` lies in ``low`` to ``high``, with it.

        Dimensions are read by the size of the anchor's component. What the unread ones can
        still add, by their limits, bounds every score; rows whose bounds miss the window are
        dropped. With ``best``, only that many highest scores, and ties, are wanted: ``low``
        then rises to the best lower bounds.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        exact = float(np.abs(anchor.astype(float)) @ self.reach) < 2 ** 53
        columns, weights = (self.doubles, anchor.astype(float)) if exact else (self.columns, anchor)
        ends = np.stack([anchor * self.least, anchor * self.most])[:, order]
        under, over = (np.append(np.cumsum(part[::-1])[::-1], 0) for part in (ends.min(axis=0), ends.max(axis=0)))
        score = np.zeros(len(rows), columns.dtype)
        for read in range(0, len(order), STEP):
            now = order[read:read + STEP]
            part = columns[now]
            score = score + weights[now] @ (part if len(rows) == part.shape[1] else part[:, rows])
            left = min(read + STEP, len(order))
            if best is not None and len(rows) > best:
                sure = np.partition(score, len(rows) - best)[len(rows) - best] + under[left]
                low = max(low, int(sure))
            kept = score >= low - over[left]
            if high is not None:
                kept &= score <= high - under[left]
            if not kept.all():
                rows, score = rows[kept], score[kept]
            if not len(rows):
                break
        return rows, score.astype(np.int64)


def _highest(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


class Best:
    """The ``k`` highest scores met so far, equal ones by id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(ids):
            self.ids, self.scores = _highest(np.concatenate([self.ids, ids]),
                                             np.concatenate([self.scores, scores]), self.k)

    def least(self) -> int:
        """The score that a further row must reach."""
        return int(self.scores[-1]) if len(self.ids) == self.k else LOWEST // 2


def _rows(found: dict[tuple[int, int], Best], anchors: np.ndarray) -> pa.RecordBatch:
    sizes = [len(best.ids) for best in found.values()]
    keys = np.repeat(np.array(list(found), np.int64).reshape(-1, 2), sizes, axis=0)
    none = [np.zeros(0, np.int64)]
    return pa.RecordBatch.from_arrays(
        [pa.array(anchors[keys[:, 0]]), pa.array(keys[:, 1]),
         pa.array(np.concatenate([best.ids for best in found.values()] or none)),
         pa.array(np.concatenate([best.scores for best in found.values()] or none))],
        names=["anchor", "positive", "id", "score"])


def hard_negatives(vectors: DataFrame, anchors: DataFrame, key: str = "vec_id", label: str = "label",
                   vector: str = "embedding", positives: int = 5, negatives: int = 5, low: int = 80,
                   high: int = 100, scale: int = 256, block_rows: int = 1 << 13,
                   most_anchors: int = 1 << 14) -> DataFrame:
    """For each anchor and each of its best positives, the highest rows of other labels whose
    score is ``low`` to ``high`` per cent of the positive's.

    Components are rounded down to whole numbers of 1 / ``scale``; the score of two rows is the
    inner product of these, which must fit in 64 bits. Higher scores come first, then smaller keys. An anchor's
    positives are the first ``positives`` other rows of its label, or all if there are fewer.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. A positive without any such negative has no rows.

    Vectors are stored by dimension, in blocks of ``block_rows``. Tasks scan their blocks for
    ``most_anchors`` anchors at a time, which bounds what is sent to them, and hand on only the
    best rows for each.

    Rows with a null key, label or vector, or with a component that is null or not finite, take no part.
    A shorter vector counts as filled up with zeros. Repeated rows count as often as they
    come, but a row is no positive for its own key; anchors that share a key count once. An empty table gives
    no rows, and other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = job_folder(spark, "hard-negatives")

    def usable(frame: DataFrame) -> DataFrame:
        values = F.transform(vector, lambda x: x.cast("double"))
        finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return (frame.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite)
                .select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                        F.transform(values, lambda x: F.floor(x * scale)).alias("vector")))

    blocks = save(usable(vectors).mapInArrow(_to_blocks(block_rows), BLOCKS), folder, "blocks")
    chosen = save(usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a"))
                  .select("id", "a.*"), folder, "anchors")
    groups = int(chosen.count() // most_anchors) + 1
    chosen = chosen.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    result = None
    for number in range(groups):
        group = chosen.where(F.col("group") == number).orderBy("id").toArrow()
        ids, labels = group["id"].to_numpy(), group["label"].to_numpy()
        size = max(map(len, group["vector"]), default=1) or 1
        codes = np.array([v + [0] * (size - len(v)) for v in group["vector"].to_pylist()], np.int64).reshape(-1, size)
        shared = spark.sparkContext.broadcast((ids, labels, codes))

        def search_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, labels, codes = shared.value
            found = {(a, 0): Best(positives) for a in range(len(ids))}
            for block in _blocks(batches, codes.shape[1]):
                for a, best in enumerate(found.values()):
                    rows = np.arange(*block.of_label(int(labels[a])))
                    rows = rows[block.ids[rows] != ids[a]]
                    rows, scores = block.scan(codes[a], rows, best.least(), None, positives)
                    best.add(block.ids[rows], scores)
            yield _rows(found, ids)

        first = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
        own = save(blocks.mapInArrow(search_positives, FOUND).withColumn("rank", F.row_number().over(first))
                   .where(F.col("rank") <= positives), folder, f"positives-{number}")
        table = own.select("anchor", "rank", "score").toArrow()
        windows = np.full((len(ids), positives), LOWEST)
        windows[np.searchsorted(ids, table["anchor"]), table["rank"].to_numpy() - 1] = table["score"].to_numpy()
        sent = spark.sparkContext.broadcast(windows)

        def search_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (ids, labels, codes), windows = shared.value, sent.value
            # The least whole score of low per cent; none is in a window that ends below it.
            tops = [[(p, -(-low * s // 100), high * s // 100) for p, s in enumerate(own) if s != LOWEST]
                    for own in windows.tolist()]
            tops = [[w for w in own if w[1] <= w[2]] for own in tops]
            found = {(a, w[0]): Best(negatives) for a, own in enumerate(tops) for w in own}
            for block in _blocks(batches, codes.shape[1]):
                everything = np.arange(len(block.ids))
                for a, own in enumerate(tops):
                    if not own:
                        continue
                    begin, end = block.of_label(int(labels[a]))
                    rows = np.concatenate([everything[:begin], everything[end:]]) if end > begin else everything
                    rows, scores = block.scan(codes[a], rows, min(max(w[1], found[a, w[0]].least()) for w in own),
                                              max(w[2] for w in own), None)
                    for p, least, most in own:
                        fits = (scores >= least) & (scores <= most)
                        found[a, p].add(block.ids[rows[fits]], scores[fits])
            yield _rows(found, ids)

        others = (blocks.mapInArrow(search_negatives, FOUND).withColumn("rank", F.row_number().over(first))
                  .where(F.col("rank") <= negatives))
        part = save(others.join(own.select("anchor", (F.col("rank") - 1).alias("positive"),
                                           F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                                ["anchor", "positive"])
                    .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                            F.col("score").alias("negative_score")), folder, f"negatives-{number}")
        result = part if result is None else result.unionByName(part)
        shared.unpersist()
        sent.unpersist()
    return result


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[Block]:
    for batch in batches:
        for ids, labels, columns in zip(*(batch.column(k) for k in range(3))):
            yield Block(ids.as_py(), labels.as_py(), columns.as_py(), dimensions)
