"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from clicklens.llm.tokens import read_definition, word_tokenizer
from clicklens.sources.tables import read_table


class SumOfSquares:
    """Open windows by fill level, and the rule that picks one for the next piece.

    ``levels[h]`` is the number of open windows that hold ``h`` tokens. A piece goes where
    the sum of the squares of these numbers gets smallest: levels that many windows share
    are used up and none piles up, so later pieces of any length find a fitting gap.
    """

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)
        self.windows: list[list[int]] = [[] for _ in range(size)]
        self.gap = 0
        self.made = 0

    def new(self) -> int:
        self.made += 1
        return self.made - 1

    def place(self, length: int) -> tuple[int, int]:
        """Window and offset for a piece shorter than a window."""
        last = self.size - length
        now = self.levels[:last + 1]
        change = 2 * (self.levels[length:] - now) + 2
        change[now == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.levels[length] + 1
        if now[last]:
            change[last] = 1 - 2 * now[last]
        level = last - int(np.argmin(change[::-1]))
        if level:
            window = self.windows[level].pop()
            self.levels[level] -= 1
            self.gap -= self.size - level
        else:
            window = self.new()
        if level + length < self.size:
            self.windows[level + length].append(window)
            self.levels[level + length] += 1
            self.gap += self.size - level - length
        return window, level

    def gaps(self) -> Iterator[tuple[int, int]]:
        """Window and level of all open windows."""
        for level, windows in enumerate(self.windows):
            for window in windows:
                yield window, level


def cut_and_place(lengths: Iterator[tuple[int, int]], size: int
                  ) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, window, offset)`` of documents ``(number, length)``.

    A document fills whole windows first; its rest is placed by the sum of squares. The
    latest documents, as many tokens as the open windows lack, wait until the end and are
    cut to close every gap. What is then left is cut into powers of two, which need no
    padding either.
    """
    state, waiting, held = SumOfSquares(size), deque(), 0
    for document, length in lengths:
        waiting.append((document, length))
        held += length
        while held - waiting[0][1] >= state.gap + size:
            number, left = waiting.popleft()
            held -= left
            start = 0
            while left - start >= size:
                yield number, start, size, state.new(), 0
                start += size
            if start < left:
                yield number, start, left - start, *state.place(left - start)

    def rooms() -> Iterator[tuple[int, int, int]]:
        left = held
        for window, level in state.gaps():
            yield window, level, size - level
            left -= size - level
        while left > 0:
            room = min(size, 1 << (left.bit_length() - 1))
            yield state.new(), 0, room
            left -= room

    room = rooms()
    window, offset, free = 0, 0, 0
    for number, length in waiting:
        start = 0
        while start < length:
            if not free:
                window, offset, free = next(room)
            part = min(free, length - start)
            yield number, start, part, window, offset
            start, offset, free = start + part, offset + part, free - part


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Pack the token ids of all texts, each closed by ``end_id``, into sequences of ``size``.

    Returns a row per piece: ``key``, ``start`` (ids of its document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    in that sequence. Every id lies in one piece and sequences have no gaps. Each task packs
    the documents that it reads, in one pass and without a shuffle; it keeps the ids of the
    few documents that still wait for their place.

    A null text is an empty one: only its end id is packed. Repeated rows are packed as often
    as they come, an empty table gives no rows, and other columns are ignored.
    """
    definition = read_definition(tokenizer)
    schema = StructType([
        StructField(key, docs.schema[key].dataType), StructField("start", LongType()),
        StructField("length", LongType()), StructField("ids", BinaryType()),
        StructField("doc_tokens", LongType()), StructField("sequence_id", LongType()),
        StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(definition)
        base = TaskContext.get().partitionId() << 36
        open_docs: dict[int, list] = {}
        end = np.array([end_id], np.uint32)

        def read() -> Iterator[tuple[int, int]]:
            number = 0
            for batch in batches:
                for name, ids in zip(batch.column(0), encoder.encode(batch.column(1))):
                    ids = np.concatenate([ids, end])
                    open_docs[number] = [name, ids, len(ids)]
                    yield number, len(ids)
                    number += 1

        rows, held = [], 0
        for number, start, length, window, offset in cut_and_place(read(), size):
            document = open_docs[number]
            name, ids, _ = document
            rows.append((name, start, length, ids[start:start + length].tobytes(), len(ids),
                         base + window, offset))
            document[2] -= length
            if not document[2]:
                del open_docs[number]
            held += length
            if held > 1 << 20:
                yield _batch(rows, schema, key)
                rows, held = [], 0
        if rows:
            yield _batch(rows, schema, key)

    return docs.select(key, text).mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: StructType, key: str) -> pa.RecordBatch:
    names, *columns = zip(*rows)
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    first = pa.array([name.as_py() for name in names], names[0].type)
    return pa.RecordBatch.from_arrays(
        [first, *(pa.array(c, k) for c, k in zip(columns, kinds))], names=schema.names)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(read_table(spark, tables_dir, "documents"), path, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
