"""Log-probabilities of documents under an n-gram model with deleted interpolation.

Texts are dealt into slices. Each slice sends its distinct words and pairs to the tasks that
count them, and these send the counts back in the same order. A slice then scores its texts
with the counts of all its words and pairs at hand: no task holds a table of the model, and
all that is sent grows in proportion to the texts.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.components import save
from clicklens.llm.words import Words, mix, slices, text_bytes
from clicklens.session import job_folder
from clicklens.sources.tables import read_table

#: A gram is the 60-bit hash of a word, or that of a pair of words with a bit on top.
HASH_BITS = 60
PAIR = 1 << HASH_BITS
END = 0x656E64
#: Upper bits of a hash that are looked up in a table.
NEAR_BITS = 22
BUCKETS = 64
#: Grams are counted in up to 2**13 groups.
MOST_GROUP_BITS = 13
#: Kinds of texts: those that are counted, those deleted from the counts while the weights are
#: learned, and those that are only scored.
KEPT, DELETED, ASKED = range(3)
WORD_BYTES = 8


def _hashed(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)


def _grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lower-case words of all texts, each text with its end, the pair that each makes with
    the one before it, and where the texts start, with the end last."""
    words, pairs, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for first, end, data, starts in slices(*text_bytes(texts.combine_chunks())):
        found = Words(data, starts, lower=True)
        offsets = found.offsets + np.arange(end - first + 1)
        hashes = np.full(offsets[-1], END)
        hashes[np.arange(len(found)) + found.texts()] = _hashed(found.hashes)
        before = np.concatenate([[END], hashes[:-1]])  # a text starts after the end of another
        words.append(hashes)
        pairs.append(_hashed(mix(mix(before.view(np.uint64)) + hashes.view(np.uint64))) | PAIR)
        sizes.append(np.diff(offsets))
    return np.concatenate(words), np.concatenate(pairs), np.cumsum(np.concatenate(sizes))


def _distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams in rising order and how often each comes."""
    grams = np.sort(grams)
    new = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[new], np.diff(new, append=len(grams))


def _find(listed: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The places of ``grams`` in ``listed``, which has them all in rising order.

    The upper bits of a hash lead straight to most places; only the others are searched for.
    """
    def upper(hashes: np.ndarray) -> np.ndarray:
        return (hashes & (PAIR - 1)) >> (HASH_BITS - NEAR_BITS)

    near = np.zeros(1 << NEAR_BITS, np.int32)
    near[upper(listed)] = np.arange(len(listed))
    place = near[upper(grams)]
    left = np.flatnonzero(listed[place] != grams)
    place[left] = np.searchsorted(listed, grams[left])
    return place


def _to_bytes(numbers: np.ndarray, width: int) -> bytes:
    """Numbers of ``width`` bytes, all their lowest bytes first: most of the upper ones are 0, so
    that little is left of them in a compressed shuffle."""
    return numbers.astype(np.int64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _numbers(data: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = data.reshape(width, -1).T
    return out.view(np.int64).ravel()


def _raw(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(row.as_buffer(), np.uint8) for row in column]


def count_grams(texts: DataFrame, group_bits: int) -> DataFrame:
    """The counts of all words and pairs, for each slice of ``texts`` (``slice``, ``text``) that
    has them. The remainder of a slice's number by 3 is the kind of its texts.

    A row holds the counts of one ``group`` of a slice's grams in their order: ``total`` in all
    kept and deleted texts, and for slices of deleted texts ``kept``, that in the kept ones.
    One row of each group also says how many words it has: ``tokens`` and ``words`` in both
    kinds of texts, ``kept_tokens`` and ``kept_words`` in the kept ones, and ``seen``, by the
    count of words in kept texts, how often these words come in the deleted ones.
    """
    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        groups, rows = [], []
        for grams, n in map(_distinct, _grams(table["text"])[:2]):
            starts = np.searchsorted(grams, np.arange((1 << group_bits) + 1) << (HASH_BITS + 1 - group_bits))
            for group in np.flatnonzero(np.diff(starts)).tolist():
                a, b = starts[group], starts[group + 1]
                groups.append(group)
                rows.append(_to_bytes(np.diff(grams[a:b], prepend=0), 8) + _to_bytes(n[a:b], 4))
        return pa.table({"slice": pa.array([key[0].as_py()] * len(rows), pa.int64()),
                         "group": pa.array(groups, pa.int32()), "grams": pa.array(rows, pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        kinds, rows = table["slice"].to_numpy() % 3, _raw(table["grams"])
        sizes = np.array([len(row) // 12 for row in rows])
        grams = np.concatenate([np.cumsum(_numbers(row[:8 * n], 8)) for row, n in zip(rows, sizes)])
        n = np.concatenate([_numbers(row[8 * size:], 4) for row, size in zip(rows, sizes)])
        listed, place = np.unique(grams, return_inverse=True)
        kind = np.repeat(kinds, sizes)
        kept, deleted = (np.bincount(place, np.where(kind == k, n, 0), len(listed)).astype(np.int64)
                         for k in (KEPT, DELETED))
        total, ends = kept + deleted, np.cumsum(sizes)
        own = [place[a:b] for a, b in zip(ends - sizes, ends)]
        word = listed < PAIR
        counts, among = np.unique(kept[word & (kept > 0) & (deleted > 0)], return_inverse=True)
        seen = np.bincount(among, deleted[word & (kept > 0) & (deleted > 0)], len(counts)).astype(np.int64)
        rest = [0] * (len(rows) - 1)
        return pa.table({
            "slice": table["slice"], "group": table["group"],
            "total": pa.array([_to_bytes(total[places], 5) for places in own], pa.binary()),
            "kept": pa.array([_to_bytes(kept[places], 5) if k == DELETED else None
                              for places, k in zip(own, kinds)], pa.binary()),
            "tokens": pa.array([int(total[word].sum()), *rest]), "words": pa.array([int((total[word] > 0).sum()), *rest]),
            "kept_tokens": pa.array([int(kept[word].sum()), *rest]),
            "kept_words": pa.array([int((kept[word] > 0).sum()), *rest]),
            "seen": pa.array([list(zip(counts.tolist(), seen.tolist())), *([] for _ in rest)],
                             pa.map_(pa.int64(), pa.int64()))})

    return (texts.groupBy("slice").applyInArrow(pack, "slice long, group int, grams binary")
            .groupBy("group").applyInArrow(add_up, (
                "slice long, group int, total binary, kept binary, tokens long, words long, kept_tokens long, "
                "kept_words long, seen map<long,long>")))


def _counts(texts: pa.Table, counted: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a slice, the counts of the one before it, of itself and of both as a
    pair; and where the texts start. The start of a text counts as often as there are texts."""
    words, pairs, offsets = _grams(texts["text"])
    n = np.concatenate([_numbers(row, 5) for row in _raw(counted.sort_by("group")["counts"])])
    listed = _distinct(words)[0]
    after, n = n[:len(listed)][_find(listed, words)], n[len(listed):]
    del words  # these arrays are as large as the texts
    pair = n[_find(_distinct(pairs)[0], pairs)]
    del pairs, n
    before = np.concatenate([[0], after[:-1]])
    before[offsets[:-1]] = after[offsets[1:] - 1]
    return before, after, pair, offsets


def _digits(count: np.ndarray) -> np.ndarray:
    """Binary digits of a count, none for 0."""
    return np.frexp(count.astype(float))[1]


def _rounded(count: Column) -> Column:
    """A count to three significant digits, downwards."""
    unit = F.pow(F.lit(10.0), F.greatest(F.floor(F.log10(count)) - 2, F.lit(0)))
    return F.when(count > 999, F.floor(count / unit) * unit).otherwise(count).cast("long")


def learn_weights(likely: np.ndarray, lower: np.ndarray, seen: np.ndarray, bucket: np.ndarray,
                  total: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Weight of the higher order per bucket, by expectation-maximisation.

    ``likely`` and ``lower`` are the probabilities that both orders give to an event, which
    the held-out text has ``seen`` so often. ``total`` has all held-out events per bucket,
    with those to which the higher order gives nothing.
    """
    weight = np.full(len(total), 0.5)
    for _ in range(rounds):
        share = weight[bucket] * likely
        share /= share + (1 - weight[bucket]) * lower
        weight = np.bincount(bucket, share * seen, len(total)) / np.maximum(total, 1)
        weight = np.clip(weight, 0, 0.9999)
    return weight


def fit_weights(texts: DataFrame, counted: DataFrame) -> tuple[float, np.ndarray]:
    """The weight of single words over equal chances for all, and that of pairs over single words
    by the binary digits of the first word's count, learned on the deleted texts."""
    tokens, kept, distinct = (value or 0 for value in counted.agg(
        F.sum("tokens"), F.sum("kept_tokens"), F.sum("kept_words")).first())
    seen = (counted.select(F.explode("seen").alias("c", "n")).groupBy(_rounded(F.col("c")).alias("c"))
            .agg(F.sum("n").alias("n")).toArrow())
    single = float(learn_weights(
        seen["c"].to_numpy() / max(kept, 1), np.full(len(seen), 1 / (distinct + 1)),
        seen["n"].to_numpy(), np.zeros(len(seen), int), np.array([tokens - kept]))[0])

    def ratios(texts: pa.Table, counted: pa.Table) -> pa.Table:
        before, after, pair, _ = _counts(texts, counted)
        lower = single * after / max(kept, 1) + (1 - single) / (distinct + 1)
        ratio = np.round(1000 * np.log10(np.maximum(pair, 1) / np.maximum(before, 1) / lower))
        found = pa.table({"bucket": _digits(before).astype(np.int64),
                          "ratio": pa.array(ratio.astype(np.int64), mask=pair == 0)})
        found = found.group_by(["bucket", "ratio"]).aggregate([([], "count_all")])
        return found.rename_columns(["bucket", "ratio", "n"])

    own = F.col("slice") % 3 == DELETED
    events = (texts.where(own).select("slice", "text").groupBy("slice")
              .cogroup(counted.where(own).select("slice", "group", F.col("kept").alias("counts")).groupBy("slice"))
              .applyInArrow(ratios, "bucket long, ratio long, n long")
              .groupBy("bucket", "ratio").agg(F.sum("n").alias("n")).toArrow())
    total = np.bincount(events["bucket"].to_numpy(), events["n"].to_numpy(), BUCKETS)
    seen = events.filter(events["ratio"].is_valid())
    weight = learn_weights(10 ** (seen["ratio"].to_numpy() / 1000), np.ones(len(seen)), seen["n"].to_numpy(),
                           seen["bucket"].to_numpy(), total)
    learned = np.flatnonzero(total)
    return single, np.interp(np.arange(BUCKETS), learned, weight[learned]) if len(learned) else weight


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text",
                most_words: int = 1 << 21, most_pairs: int = 1 << 19) -> DataFrame:
    """Log10 probability of every text under a model of the texts that are not ``held_out``.

    A token's probability mixes its share after the token before it, its share of all tokens
    and equal chances. One training text in ten is deleted from the counts while the weights
    are learned on it by expectation-maximisation, apart for contexts of each frequency.

    All words and pairs of all training texts are counted, and every count used is exact. A task
    handles texts of about ``most_words`` words at a time, and adds up the counts of about
    ``most_pairs`` pairs at a time; neither changes the scores.

    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    (add-one single words) and ``score``. A null or empty text has its end as only token.
    Repeated rows come back as often as given and an empty table gives no rows.
    """
    folder = job_folder(docs.sparkSession, "language-model")
    deleted = F.coalesce(F.pmod(F.xxhash64(key), F.lit(10)) == 0, F.lit(False))
    docs = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text).alias("text"), deleted.alias("deleted"))
    kind = F.when(F.col("held_out"), ASKED).when(F.col("deleted"), DELETED).otherwise(KEPT)
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    words = {row["kind"]: row["size"] // WORD_BYTES for row in
             docs.groupBy(kind.alias("kind")).agg(size.alias("size")).collect()}
    group_bits = min(max((sum(words.values()) // max(most_pairs, 1)).bit_length(), 1), MOST_GROUP_BITS)
    parts = reduce(lambda rest, k: F.when(kind == k, words[k] // max(most_words, 1) + 1).otherwise(rest), words, F.lit(1))
    texts = docs.select("key", "held_out", "text", (
        3 * F.pmod(F.xxhash64("key", "text"), parts.cast("long")) + kind).alias("slice"))

    counted = save(count_grams(texts.select("slice", "text"), group_bits), folder, "counts")
    single, weight = fit_weights(texts, counted)
    tokens, distinct = (value or 0 for value in counted.agg(F.sum("tokens"), F.sum("words")).first())
    schema = docs.select("key", "held_out").schema
    for column, kind_of in [("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double")]:
        schema = schema.add(column, kind_of)

    def score(texts: pa.Table, counted: pa.Table) -> pa.Table:
        before, after, pair, offsets = _counts(texts, counted)
        own = np.where(before > 0, weight[_digits(before)], 0.0)
        chance = own * pair / np.maximum(before, 1)
        chance += (1 - own) * (single * after / max(tokens, 1) + (1 - single) / (distinct + 1))
        base = np.log10((after + 1) / (tokens + distinct + 1))
        return pa.table([texts["key"], texts["held_out"], np.diff(offsets), *(
            np.add.reduceat(values, offsets[:-1]) for values in ((after > 0).astype(np.int64), base, np.log10(chance)))],
            names=schema.names)

    scored = (texts.groupBy("slice")
              .cogroup(counted.select("slice", "group", F.col("total").alias("counts")).groupBy("slice"))
              .applyInArrow(score, schema))
    return save(scored, folder, "scored").select(
        F.col("key").alias(key), "held_out", "n_tokens", "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document; one in seven is held out of the training text."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return score_texts(read_table(spark, tables_dir, "documents"), fold == 2)
