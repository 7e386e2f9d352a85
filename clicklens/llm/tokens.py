"""Token ids of whole texts, and counts of them behind a cache of content digests."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.words import Words, slices, sums, text_bytes
from clicklens.session import job_folder
from clicklens.sources.tables import read_table

COUNT_SCHEMA = "tokenizer string, digest binary, n_tokens long"
#: Upper bits of a word's hash that are looked up in a table.
NEAR_BITS = 22


class WordTokenizer:
    """Encodes texts word by word and remembers the ids of each distinct word.

    Right for tokenizers that drop white space and never join characters across it: then
    the ids of a text are those of its words in order. Most words of a corpus repeat, so
    this costs a fraction of encoding whole texts. The memory is emptied when it holds
    ``most`` words.
    """

    def __init__(self, definition: str, most: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.near = np.zeros(1 << NEAR_BITS, np.int32)
        self.first = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, given with their hashes in rising order."""
        found, counts = [], []
        for i in range(0, len(words), 2000):
            part = words[i:i + 2000]
            encoded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            starts = np.cumsum([0] + [len(w) + 1 for w in part])
            places = np.fromiter((a for a, _ in encoded.offsets), np.int64, len(encoded))
            counts.append(np.bincount(np.searchsorted(starts, places, "right") - 1,
                                      minlength=len(part)))
            found.append(np.array(encoded.ids, np.uint32))
        length = np.concatenate(counts).astype(np.int64)
        first = len(self.ids) + np.cumsum(length) - length
        keys = np.concatenate([self.keys, hashes])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.near[self.keys >> np.uint64(64 - NEAR_BITS)] = np.arange(len(keys))
        self.first = np.concatenate([self.first, first])[order]
        self.length = np.concatenate([self.length, length])[order]
        self.ids = np.concatenate([self.ids, *found])

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each hash in memory, and which of the hashes aren't there.

        The upper bits of a hash lead straight to most places; only the others are searched for.
        """
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        place = self.near[hashes >> np.uint64(64 - NEAR_BITS)].astype(np.int64)
        left = np.flatnonzero(self.keys[place] != hashes)
        place[left] = np.minimum(np.searchsorted(self.keys, hashes[left]), len(self.keys) - 1)
        return place, left[self.keys[place[left]] != hashes[left]]

    def _entries(self, data: np.ndarray, words: Words) -> np.ndarray:
        """The place of each word in memory; unknown words are encoded first."""
        if len(self.keys) > self.most:
            self._forget()
        place, new = self._find(words.hashes)
        if len(new):
            new = new[np.argsort(words.hashes[new], kind="stable")]
            hashes = words.hashes[new]
            new = new[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
            raw = data.tobytes()
            self._learn(words.hashes[new], [
                raw[a:b].decode("utf-8", "replace")
                for a, b in zip(words.begins[new].tolist(), words.ends[new].tolist())])
            place, _ = self._find(words.hashes)
        return place

    def count(self, column: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        out = [np.zeros(0, np.int64)]
        for _, _, data, starts in slices(*text_bytes(column)):
            words = Words(data, starts)
            place = self._entries(data, words)
            out.append(sums(self.length[place], words.offsets))
        return np.concatenate(out)

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for _, _, data, starts in slices(*text_bytes(column)):
            words = Words(data, starts)
            place = self._entries(data, words)
            length = self.length[place]
            ends = np.cumsum(length)
            total = int(ends[-1]) if len(ends) else 0
            ids = self.ids[np.arange(total) + np.repeat(self.first[place] - ends + length, length)]
            bounds = np.concatenate([[0], ends])[words.offsets]
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                yield ids[a:b]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, kept between tasks."""
    return WordTokenizer(definition)


def read_definition(path: str) -> str:
    """A tokenizer's JSON file, read where the job is planned and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    try:
        stored = spark.read.schema(COUNT_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], COUNT_SCHEMA)
    return (stored.where(F.col("tokenizer") == version)
            .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Number of tokens of every text: ``key``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the JSON file of a tokenizer that drops white space. ``cache`` is a
    folder of counts by content digest and tokenizer version, which is made when missing
    and can serve any number of runs: only distinct contents that it lacks are encoded,
    and their counts are appended to it. Contents are alike when they differ in white space
    only. An interrupted run may leave some counts twice; readers take one of them.

    A null text counts as empty and has no tokens. Repeated rows are returned as often as
    they come, an empty table gives no rows, and other columns are ignored.
    """
    definition = read_definition(tokenizer)
    version = hashlib.sha256(definition.encode()).hexdigest()[:16]
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.octet_length(whole).cast("long").alias("n_bytes"),
                       F.btrim(F.regexp_replace(whole, r"[\x20\x09-\x0D]+", " ")).alias("content"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("content", 256)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(definition)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "tokenizer": pa.array([version] * len(batch), pa.string()),
                "digest": batch.column("digest"),
                "n_tokens": encoder.count(batch.column("content"))})

    spark = docs.sparkSession
    missing = (rows.select("digest", "content")
               .join(_stored_counts(spark, cache, version), "digest", "left_anti")
               .dropDuplicates(["digest"]))
    missing.mapInArrow(encode, COUNT_SCHEMA).write.mode("append").parquet(cache)
    return (rows.select("key", "n_bytes", "digest")
            .join(_stored_counts(spark, cache, version), "digest")
            .select(F.col("key").alias(key), "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a window of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, tables_dir, "documents"), path,
                          f"{job_folder(spark, 'token-counts')}/cache")
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
