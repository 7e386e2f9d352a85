"""Rules on the wording of documents, and bands of n-gram perplexity for each language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from clicklens.llm.components import save
from clicklens.llm.word_order import SLICE_ROWS, add_order, group_bits, pack_slice
from clicklens.llm.words import Words, distinct, mix, shingles, slices, sums, text_bytes
from clicklens.session import free_shuffles, job_folder
from clicklens.sources.tables import read_table

ORDER = 4
_NEWLINE_ONLY = np.zeros(256, dtype=bool)
_NEWLINE_ONLY[10] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _classes() -> np.ndarray:
    """64 classes of bytes: letters without case, digits, blanks, line ends, sentence marks,
    other marks, control bytes, and 32 classes for the bytes of other characters."""
    out = np.full(256, 30, np.uint32)
    for byte in range(256):
        if chr(byte).isascii() and chr(byte).isalpha():
            out[byte] = ord(chr(byte).lower()) - ord("a")
        elif byte in b"0123456789":
            out[byte] = 26
        elif byte in b" \t\v\f\r":
            out[byte] = 27
        elif byte in b".,;:!?'\"-()":
            out[byte] = 29
        elif byte < 32:
            out[byte] = 31
        elif byte > 127:
            out[byte] = 32 + byte % 32
    out[10] = 28
    return out


_CLASS = _classes()


def byte_classes(data: np.ndarray) -> np.ndarray:
    return _CLASS[data]


def gram_codes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each byte, the classes of it and the three before it in its text as one number
    below 2**24. A text is preceded by line ends."""
    shift = np.repeat(np.arange(1, len(starts)), np.diff(starts)) * (ORDER - 1)
    padded = np.full(len(data) + (len(starts) - 1) * (ORDER - 1), 28, np.uint32)
    place = np.arange(len(data)) + shift
    padded[place] = byte_classes(data)
    return ((padded[place - 3] << 18) | (padded[place - 2] << 12) | (padded[place - 1] << 6)
            | padded[place])


class KneserNey:
    """Interpolated modified Kneser-Ney over n-grams of byte classes.

    Each order is a pair of arrays, the n-grams seen in rising order and their
    probabilities; the weights left to shorter contexts are kept the same way. Four classes
    of 64 bound the arrays at 2**24 entries, whatever the size of the corpus.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        grams, counts = grams[order].astype(np.int64), counts[order].astype(np.float64)
        levels = []
        for size in range(ORDER, 0, -1):
            levels.append((size, grams, counts))
            grams, counts = np.unique(grams & ((1 << 6 * (size - 1)) - 1), return_counts=True)
        self.keys, self.probability, self.contexts, self.rest = {}, {}, {}, {}
        for size, grams, counts in reversed(levels):
            many = [max(int(np.sum(counts == k)), 1) for k in (1, 2, 3, 4)]
            share = many[0] / (many[0] + 2 * many[1])
            cut = np.array([0.0] + [min(max(k - (k + 1) * share * many[k] / many[k - 1], 0.1), k)
                                    for k in (1, 2, 3)])
            taken = np.minimum(cut[np.minimum(counts, 3).astype(int)], counts)
            contexts, place = np.unique(grams >> 6, return_inverse=True)
            total = np.bincount(place, counts)
            self.keys[size], self.contexts[size] = grams, contexts
            self.rest[size] = np.bincount(place, taken) / total
            self.probability[size] = ((counts - taken) / total[place] + self.rest[size][place]
                                      * self.of(grams & ((1 << 6 * (size - 1)) - 1), size - 1))

    def of(self, grams: np.ndarray, size: int = ORDER) -> np.ndarray:
        """Probability of the last class of each n-gram after the others."""
        if not size:
            return np.full(len(grams), 1 / 64)
        place = np.minimum(np.searchsorted(self.keys[size], grams), len(self.keys[size]) - 1)
        out = self.probability[size][place]
        new = np.flatnonzero(self.keys[size][place] != grams)
        if len(new):
            left = self.contexts[size]
            place = np.minimum(np.searchsorted(left, grams[new] >> 6), len(left) - 1)
            weight = np.where(left[place] == grams[new] >> 6, self.rest[size][place], 1.0)
            out[new] = weight * self.of(grams[new] & ((1 << 6 * (size - 1)) - 1), size - 1)
        return out

    def table(self) -> np.ndarray:
        """Log10 probabilities of the seen n-grams by their number; 0 for all others."""
        out = np.zeros(1 << 6 * ORDER, np.float32)
        out[self.keys[ORDER]] = np.log10(self.probability[ORDER])
        return out


def likeness(words: Words) -> np.ndarray:
    """A number per text that copies share, and near copies as often as they share runs of
    five words: the least hash of such a run."""
    hashes, offsets = shingles(words, 5)
    out, full = np.zeros(len(offsets) - 1, np.uint64), np.diff(offsets) > 0
    if len(hashes):
        out[full] = np.minimum.reduceat(hashes, offsets[:-1][full])
    return out.view(np.int64)


def unlike_texts(docs: DataFrame, text: str) -> DataFrame:
    """One text, ``content``, of each ``likeness``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, starts in slices(*text_bytes(batch.column(0))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(likeness(Words(data, starts))), batch.column(0).slice(first, end - first)],
                    names=["likeness", "content"])

    return (docs.select(text).mapInArrow(run, "likeness long, content string")
            .groupBy("likeness").agg(F.min("content").alias("content")).select("content"))


def fit_language_model(docs: DataFrame, text: str = "text") -> KneserNey | None:
    """A model of all texts, with copies and near copies counted once; None when they hold no
    character."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 6 * ORDER, np.int64)
        for batch in batches:
            for _, _, data, starts in slices(*text_bytes(batch.column(0))):
                codes = np.sort(gram_codes(data, starts))
                new = np.flatnonzero(np.diff(codes, prepend=np.uint32(1 << 31)))
                total[codes[new]] += np.diff(new, append=len(codes))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"gram": seen, "n": total[seen]})

    counts = (unlike_texts(docs, text).mapInArrow(count, "gram long, n long")
              .groupBy("gram").agg(F.sum("n").alias("n")).toArrow())
    if not len(counts):
        return None
    return KneserNey(counts["gram"].to_numpy(), counts["n"].to_numpy())


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words that lie in runs of three words found twice or more in it."""
    runs = np.maximum(words.counts - 2, 0)
    owner = np.repeat(np.arange(len(runs)), runs)
    first = np.arange(len(owner)) + np.repeat(words.offsets[:-1] - np.cumsum(runs) + runs, runs)
    h = words.hashes
    code = mix(mix(mix(owner.astype(np.uint64)) + h[first]) + h[first + 1]) + h[first + 2]
    order = np.argsort(code)
    same = np.flatnonzero(code[order][1:] == code[order][:-1])
    found = np.zeros(len(words) + 1, dtype=np.int64)
    twice = first[np.concatenate([order[same], order[same + 1]])]
    for k in range(3):
        found[twice + k] = 1
    return sums(found[:-1], words.offsets)


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measures(data: np.ndarray, starts: np.ndarray, words: Words | None = None) -> list[np.ndarray]:
    words = words or Words(data, starts)
    inside = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=inside[1:])
    lines = Words(data, starts, space=_NEWLINE_ONLY)
    full = np.searchsorted(words.begins, lines.begins) < np.searchsorted(words.begins, lines.ends)
    offsets = np.concatenate([[0], np.cumsum(full)])[lines.offsets]
    unlike = distinct(lines.hashes[full], offsets)[1]
    return [words.counts, sums(inside[words.ends] - inside[words.begins], words.offsets),
            sums(_SYMBOL[data].astype(np.int64), starts), np.diff(offsets) - np.diff(unlike),
            _repeated_words(words)]


def measure(docs: DataFrame, model: KneserNey | None, folder: str, key: str = "doc_id", text: str = "text",
            language: str = "lang", most_words: int = 1 << 21) -> DataFrame:
    """The measures of every text, its ``likeness``, ``surprise``, the mean of -log10 of its
    characters' probabilities (null for an empty text), and the ``order`` of its words.

    A task handles texts of about ``most_words`` words at a time, which doesn't change the results.
    """
    schema = StructType([docs.schema[key], docs.schema[language],
                         *(StructField(name, LongType()) for name in [*MEASURES, "likeness"]),
                         StructField("surprise", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    bits = group_bits(docs.agg(F.sum(F.octet_length(text))).first()[0] or 0)
    free_shuffles(docs.sparkSession)  # those of the model

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        known = shared.value.table() if shared.value else None
        for batch in batches:
            for first, end, data, starts in slices(*text_bytes(batch.column(2))):
                surprise, words = np.full(end - first, np.nan), Words(data, starts)
                if len(data):
                    codes = gram_codes(data, starts)
                    logs = known[codes].astype(np.float64)
                    new = np.flatnonzero(logs == 0)
                    logs[new] = np.log10(shared.value.of(codes[new].astype(np.int64)))
                    size = np.diff(starts)
                    surprise[size > 0] = (-sums(logs, starts))[size > 0] / size[size > 0]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first),
                     batch.column(1).slice(first, end - first),
                     *(pa.array(m, pa.int64()) for m in measures(data, starts, words)),
                     pa.array(likeness(words)),
                     pa.array(surprise, from_pandas=True)], names=schema.names), words.hashes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, texts, hashes = TaskContext.get().partitionId() << 32, [], []
        for rows, words in measured(batches):
            texts.append(rows)
            hashes.append(words)
            if sum(map(len, hashes)) >= most_words:
                yield pack_slice(number, pa.Table.from_batches(texts), np.concatenate(hashes), bits)
                number, texts, hashes = number + 1, [], []
        if texts:
            yield pack_slice(number, pa.Table.from_batches(texts), np.concatenate(hashes), bits)

    return add_order(docs.select(key, language, text).mapInArrow(run, SLICE_ROWS), schema, folder)


def perplexity_bands(measured: DataFrame, language: str, reach: float, least_reach: float,
                     few_reach: float) -> DataFrame:
    """The lowest and highest accepted ``surprise`` of each language, and its lowest ``order``.

    The band reaches ``reach`` times the distance between the quartiles beyond them, and
    ``least_reach`` at least. Texts of one ``likeness`` count once, so that many copies of a
    text don't draw both quartiles to it. Quartiles of ``n`` texts say little when these are
    few, so the band is wider by ``few_reach / n``: a language is judged by its own texts only,
    and the more strictly the more there are.
    """
    texts = measured.groupBy(F.col(language).alias("band_of"), "likeness").agg(
        F.min("surprise").alias("surprise"), F.min("order").alias("order"))
    bands = texts.groupBy("band_of").agg(F.percentile_approx("surprise", [0.25, 0.75], 1000).alias("q"),
                                         F.percentile_approx("order", [0.25, 0.75], 1000).alias("o"),
                                         F.count("surprise").alias("n"))

    def beyond(quartiles: str) -> Column:
        return (F.greatest(reach * (F.col(quartiles)[1] - F.col(quartiles)[0]), F.lit(least_reach))
                + few_reach / F.greatest("n", F.lit(1)))

    return bands.select("band_of", (F.col("q")[0] - beyond("q")).alias("lowest"),
                        (F.col("q")[1] + beyond("q")).alias("highest"),
                        (F.col("o")[0] - beyond("o")).alias("least_order"))


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  language: str = "lang", least_words: int = 50, most_repeated: int = 50,
                  reach: float = 3.0, least_reach: float = 0.03, few_reach: float = 10.0) -> DataFrame:
    """Measures of every document, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``least_words`` words, or when over
    ``most_repeated`` percent of them lie in repeated runs of three words. Others are kept
    if their perplexity, under a model of all texts, lies within the band of their language:
    odd symbols or random letters lie above it, boilerplate repeated over and over below.
    Copies and near copies count once in the model and the bands.

    That model sees how words are spelled. Their order is judged by all word pairs of all other
    texts (``word_order``): texts whose words follow one another far less like those of their
    language are rejected too.

    A null text counts as empty and fails. Texts without a language form a group of their
    own. Repeated rows come back as often as given; an empty table gives no rows.
    """
    folder = job_folder(docs.sparkSession, "quality-rules")
    measured = save(measure(docs, fit_language_model(docs, text), folder, key, text, language), folder, "measured")
    bands = save(perplexity_bands(measured, language, reach, least_reach, few_reach), folder, "bands")
    failed = ((F.col("n_words") < least_words)
              | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    # A mean over few words varies more.
    in_order = F.col("order") + 1 / F.sqrt("n_words") >= F.col("least_order")
    return (measured.join(bands, F.col(language).eqNullSafe(F.col("band_of")), "left")
            .select(key, *MEASURES, failed.alias("base_failed"),
                    (~failed & F.coalesce(F.col("surprise").between(F.col("lowest"), F.col("highest")) & in_order,
                                          F.lit(False))).alias("kept"),
                    F.pow(F.lit(10.0), "surprise").alias("perplexity"), F.col("order").alias("word_order")))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wording measures and verdict of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
