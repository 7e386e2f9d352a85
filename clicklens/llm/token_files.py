"""Token ids of a corpus in binary files of fixed-width codes, with random access."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from clicklens.llm.components import save
from clicklens.llm.tokens import read_definition, word_tokenizer
from clicklens.session import job_folder
from clicklens.sources.tables import read_table

#: A file holds blocks of packed ids, then where each block starts, then its tail.
BLOCK = 1 << 16
TAIL = np.dtype([("magic", "S4"), ("bits", "<u4"), ("block", "<u8"), ("ids", "<u8")])
MAGIC = b"TIDS"


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, the lowest first; the last byte is filled up with zeros."""
    wide = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(wide, axis=1, count=bits, bitorder="little"), bitorder="little").tobytes()


def unpack_bits(data: bytes | np.ndarray, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of packed ``data``."""
    flat = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    out = np.zeros((n, 4), np.uint8)
    packed = np.packbits(flat, axis=1, bitorder="little")
    out[:, :packed.shape[1]] = packed
    return out.view("<u4").ravel()


class TokenFileWriter:
    """Writes ids, given in pieces of any length, to an output stream."""

    def __init__(self, out, bits: int, block: int = BLOCK):
        self.out, self.bits, self.block = out, bits, block
        self.starts, self.place, self.count = [], 0, 0
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        self.count += len(ids)
        if self.held >= self.block:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % self.block
            for i in range(0, whole, self.block):
                self._write(ids[i:i + self.block])
            self.waiting, self.held = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        data = pack_bits(ids, self.bits)
        self.starts.append(self.place)
        self.place += len(data)
        self.out.write(data)

    def close(self) -> None:
        if self.held:
            self._write(np.concatenate(self.waiting))
        self.out.write(np.array(self.starts + [self.place], "<u8").tobytes())
        self.out.write(np.array((MAGIC, self.bits, self.block, self.count), TAIL).tobytes())
        self.out.close()


class TokenFile:
    """Reads any stretch of the ids in a file; only the blocks that hold it are fetched."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        size = file.size()
        tail = np.frombuffer(file.read_at(TAIL.itemsize, size - TAIL.itemsize), TAIL)[0]
        if tail["magic"] != MAGIC:
            raise ValueError("not a file of token ids")
        self.bits, self.block, self.count = (int(tail[name]) for name in ("bits", "block", "ids"))
        blocks = -(-self.count // self.block) + 1
        self.starts = np.frombuffer(file.read_at(8 * blocks, size - TAIL.itemsize - 8 * blocks), "<u8")

    def read(self, first: int, n: int) -> np.ndarray:
        if not n:
            return np.zeros(0, np.uint32)
        a, b = first // self.block, -(-(first + n) // self.block)
        begin, end = int(self.starts[a]), int(self.starts[b])
        ids = unpack_bits(self.file.read_at(end - begin, begin), self.bits,
                          min(b * self.block, self.count) - a * self.block)
        return ids[first - a * self.block:][:n]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Write the ids of all texts, each closed by ``end_id``, to files in ``folder``, in the order
    of ``key``, and return their index.

    Every id takes as many bits as the largest id of the vocabulary needs. Blocks hold 65,536
    ids, so each but the last starts at a whole byte, and a table at the end of the file says
    where. The index, also a table in ``folder``, has ``key``, ``file``, ``first`` (ids before
    the document in its file), ``n_tokens`` and ``start`` (ids before it in all files). A task
    that runs again writes a new file, and the index names only files of tasks that ended well.

    A null text is empty: only its end id is written. Rows without a key come first; rows that
    share one are written one after the other. An empty table gives an empty index, and other
    columns are ignored.
    """
    definition = read_definition(tokenizer)
    bits = max(word_tokenizer(definition).tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()
    kind = docs.schema[key].dataType
    listed = StructType([StructField("key", kind)]).add("part", "long").add("file", "string")
    listed = listed.add("first", "long").add("n_tokens", "long")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_tokenizer(definition), np.array([end_id], np.uint32)
        system, path = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}.ids"
        writer = None
        for batch in batches:
            if not len(batch):
                continue
            if writer is None:
                system.create_dir(f"{path}/ids", recursive=True)
                writer = TokenFileWriter(system.open_output_stream(f"{path}/ids/{name}", compression=None), bits)
            first, sizes = [], []
            for ids in encoder.encode(batch.column(1)):
                first.append(writer.count)
                sizes.append(len(ids) + 1)
                writer.add(ids)
                writer.add(end)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(batch), pa.int64()), pa.array([name] * len(batch)),
                 pa.array(first, pa.int64()), pa.array(sizes, pa.int64())], names=listed.names)
        if writer is not None:
            writer.close()

    # The row number splits a key that very many rows share.
    ordered = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
               .withColumn("row", F.monotonically_increasing_id())
               .repartitionByRange("key", "row").sortWithinPartitions("key", "row").select("key", "text"))
    index = save(ordered.mapInArrow(write, listed), folder, "written")
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    return save(index.join(files.select("file", before.alias("before")), "file").select(
        F.col("key").alias(key), "file", "first", "n_tokens", (F.col("before") + F.col("first")).alias("start")),
        folder, "index")


def read_token_files(selected: DataFrame, folder: str, key: str = "doc_id", most: int = 1 << 22) -> DataFrame:
    """The ids of the rows of ``selected``, taken from the index: ``key``, ``start``, ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit).

    Tasks read stretches of the files in order, up to about ``most`` ids at a time.
    """
    schema = StructType([selected.schema[key], StructField("start", LongType()),
                         StructField("n_tokens", LongType()), StructField("ids", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            names = batch.column(0).to_pylist()
            first, n = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            a = 0
            while a < len(batch):
                b = a + 1  # the rows a to b follow closely on each other
                while (b < len(batch) and names[b] == names[a] and first[b] - first[b - 1] - n[b - 1] < BLOCK
                       and first[b] + n[b] - first[a] <= most):
                    b += 1
                if names[a] != name:
                    name, file = names[a], TokenFile(system.open_input_file(f"{path}/ids/{names[a]}"))
                ids = file.read(int(first[a]), int(first[b - 1] + n[b - 1] - first[a])).tobytes()
                places = (4 * (first[a:b] - first[a])).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(3).slice(a, b - a), batch.column(4).slice(a, b - a), batch.column(2).slice(a, b - a),
                     pa.array([ids[p:p + 4 * m] for p, m in zip(places, n[a:b].tolist())], pa.binary())],
                    names=schema.names)
                a = b

    # The index is small, but each of its rows stands for a document to read: it is dealt to a
    # fixed number of tasks, which Spark doesn't join.
    tasks = int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretch = F.floor(F.col("first") / most)
    return (selected.select("file", "first", "n_tokens", key, "start").repartition(tasks, "file", stretch)
            .sortWithinPartitions("file", "first").mapInArrow(run, schema))


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the ids of every document lie in the files, and a checksum of what they hold."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = job_folder(spark, "token-files")
    index = write_token_files(read_table(spark, tables_dir, "documents"), path, folder, end_id=1)
    return read_token_files(index, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
