"""Operators for training text against brute force, on small odd tables.

All texts are made up. Columns named like the operators' own must not disturb them.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import (archives, code_search, language_model, mixing, near_duplicates, packing,
                           quality_classifier, quality_rules, tokens, url_filter)
from clicklens.llm.components import components
from clicklens.session import job_folder
from corpus_pipeline import STAGES, distinct_documents, well_worded_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BASE = " ".join(f"word{i}" for i in range(100))
TEXTS = [None, "", " \t\n", "One", BASE, BASE.upper(), BASE + " end", "x " + BASE, "ab " * 9000,
         "Don't stop <|endoftext|>here, café 中文 1234 !!", "a b c a b c\na b\na b\n",
         BASE.replace("word5", "other")]
EXTRA = ["key", "id", "band", "digest", "size", "row", "n", "part", "block", "taken", "component"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}")
            for i, t in enumerate(TEXTS)]
    rows.append(rows[4])
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return frame.select("*", *(F.lit("clash").alias(c) for c in EXTRA)).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i > 3), 0) for i in range(12)] + [(None, 1, 0), (1, None, 0)],
                                 "doc_id long, quality int, toxic int")


def encoder():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(TOKENIZER)


def words(text):
    return (text or "").encode().split()


def test_token_counts_come_from_the_cache_when_known(spark, docs, tmp_path):
    cache = str(tmp_path / "cache")
    for _ in range(2):
        got = tokens.count_tokens(docs, TOKENIZER, cache).collect()
        assert len(got) == len(TEXTS) + 1
        for row in got:
            text = TEXTS[row["doc_id"]] or ""
            assert row["n_tokens"] == len(encoder().encode(text, add_special_tokens=False).ids)
            assert row["n_bytes"] == len(text.encode())
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count()
    assert tokens.count_tokens(docs.limit(0), TOKENIZER, cache).isEmpty()


def test_packed_pieces_restore_every_document(docs):
    rows = packing.pack(docs.where("doc_id <> 4"), TOKENIZER, 2, size=64).collect()
    ends = Counter()
    for row in rows:
        ends[row["sequence_id"]] += row["length"]
        assert row["offset"] + row["length"] <= 64
    assert all(n == 64 or n & (n - 1) == 0 for n in ends.values())
    for number, text in enumerate(TEXTS):
        if number != 4:
            ids = encoder().encode(text or "", add_special_tokens=False).ids + [2]
            own = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == number)
            assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist() == ids
    assert packing.pack(docs.limit(0), TOKENIZER, 2).isEmpty()


def test_large_near_duplicate_groups_lose_no_link(spark):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(w if rng.random() > 0.04 else f"new{rng.integers(1 << 40)}"
                         for w in BASE.split())) for i in range(60)]
    sets = [{tuple(t.split()[j:j + 3]) for j in range(98)} for _, t in rows]
    group = list(range(60))
    for i in range(60):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(group))
    assert 1 < len(set(group)) < 60


def test_near_duplicates_of_odd_texts(docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert got[0] == (0, 0) and got[1] == (0, 1) and got[2] == (0, 2) and got[3] == (1, 3)
    assert [got[i][1] for i in (4, 5, 6, 7, 11)] == [4, 4, 4, 4, 11 if got[11][1] == 11 else 4]
    assert near_duplicates.near_duplicates(docs.limit(0)).isEmpty()


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert components(chain).agg(F.count("*"), F.max("component")).first() == (200, 0)


def test_base_scores_equal_brute_force_and_pairs_help(docs):
    got = language_model.score_texts(docs, F.col("doc_id") == 7, most_words=20).collect()
    known = Counter(w for i, t in [*enumerate(TEXTS), (4, BASE)] if i != 7
                    for w in [*(t or "").encode().lower().split(), None])
    total, distinct = sum(known.values()), len(known)
    for row in got:
        own = [*(TEXTS[row["doc_id"]] or "").encode().lower().split(), None]
        expected = sum(math.log10((known[w] + 1) / (total + distinct + 1)) for w in own)
        assert row["base_score"] == pytest.approx(expected) and row["n_tokens"] == len(own)
        assert row["n_known"] == sum(known[w] > 0 for w in own) and row["train_tokens"] == total
        assert row["score"] < 0
    assert language_model.score_texts(docs.limit(0), F.lit(False)).isEmpty()


def test_rare_pairs_count_whatever_the_model_holds(spark):
    texts = ["p q s", "q p r", "p s r q", "r s p s", "s q r p", "t p u"] * 5 + ["a b", "a c", "b c"]
    held_out = ["r a b r", "r b a r", "p q s", "new p q", None]
    docs = spark.createDataFrame(list(enumerate(texts + held_out)), "doc_id long, text string")
    score = lambda **most: {r["doc_id"]: r["score"] for r in language_model.score_texts(
        docs, F.col("doc_id") >= len(texts), **most).collect()}
    whole = score()
    assert whole[len(texts)] > whole[len(texts) + 1] + 0.01  # only "a b" is seen, and once
    assert score(most_pairs=3) == pytest.approx(whole, rel=1e-5)


def test_weights_maximise_the_held_out_likelihood():
    likely, lower = np.array([0.5, 0.001]), np.array([0.1, 0.2])
    weight = language_model.learn_weights(likely, lower, np.array([6, 4]), np.zeros(2, int), np.array([10]))[0]
    score = lambda w: 6 * math.log(w * 0.5 + (1 - w) * 0.1) + 4 * math.log(w * 0.001 + (1 - w) * 0.2)
    assert score(weight) >= max(score(w) for w in np.linspace(0.001, 0.999, 999)) - 1e-3


def test_mixed_sources_come_near_their_targets(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 4))
        .alias("source"), (F.xxhash64("id") % 50 + 50).alias("size"))
    got = mixing.allocate(rows, F.col("size"), block=1 << 10, shard=1 << 13)
    assert got.exceptAll(mixing.allocate(rows.repartition(7), F.col("size"), block=1 << 10, shard=1 << 13)).isEmpty()
    by = got.drop("size").join(rows, "doc_id").groupBy("source", "target").agg(
        F.sum(F.col("size") * F.size("shards")).alias("taken"), F.max(F.size("shards")).alias("most")).collect()
    assert len(by) == 5
    assert all(abs(r["taken"] - r["target"]) < 60 and r["most"] <= 2 for r in by)
    shards = got.select("size", F.explode("shards").alias("s")).groupBy("s").agg(F.sum("size").alias("n"))
    low, high = shards.agg(F.min("n"), F.max("n")).first()
    assert shards.count() == 32 and high < 4 * low


def test_split_quotas_keep_every_block(spark):
    quotas = spark.createDataFrame([(0, 1), (1, 0), (2, 700), (3, 55)], "part int, n long")
    dealt = mixing.split_quotas(quotas, 3, 5)
    assert {r["part"]: r["n"] for r in dealt.groupBy("part").agg(F.sum("n").alias("n")).collect()} == {
        0: 1, 2: 700, 3: 55}
    assert {r["n"] for r in dealt.groupBy("shard").agg(F.sum("n").alias("n")).collect()} == {94, 95}


def test_wording_measures_and_odd_texts(docs):
    got = {r["doc_id"]: r for r in quality_rules.judge_quality(docs).collect()}
    row = got[10]
    assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (10, 10, 1, 8)
    assert all(got[i]["base_failed"] and not got[i]["kept"] for i in (0, 1, 2, 3, 8))
    assert got[4]["kept"]
    assert quality_rules.judge_quality(docs.limit(0)).isEmpty()


def test_copies_do_not_close_the_band_of_a_language(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").where("lang = 'en'")
    docs = docs.select("doc_id", "text", "lang")
    text = F.lit(docs.orderBy("doc_id").where("length(text) > 600").first()["text"])
    kept = lambda rows: rows.where("doc_id >= 0 AND kept").count()
    alone = kept(quality_rules.judge_quality(docs))
    for copy in (text, F.concat(text, F.lit(" "), "id")):
        copies = spark.range(3 * docs.count()).select((-1 - F.col("id")).alias("doc_id"), copy.alias("text"),
                                                      F.lit("en").alias("lang"))
        assert kept(quality_rules.judge_quality(docs.unionByName(copies))) > 0.95 * alone > 100


@pytest.mark.parametrize("size", [6, 60, 300])
def test_documents_of_a_small_language_stay(spark, size):
    """English documents beside the same kind of text in Greek letters, made up by replacing letters."""
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").where("lang = 'en'")
    labels = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/labels.parquet")
    good = docs.join(labels.where("quality = 1"), "doc_id", "left_semi").select("doc_id", "text", "lang")
    greek = good.orderBy("doc_id").limit(size).select(
        (F.col("doc_id") + 10 ** 6).alias("doc_id"), F.lit("el").alias("lang"),
        F.translate(F.lower("text"), "abcdefghiklmnoprstuxyz", "αβψδεφγηικλμνοπρστυχυζ").alias("text"))
    noise = spark.createDataFrame([(-1, "#x9 @@ %% zq; " * 3 + " ".join(f"{i * 7919 % 9973:x}#" for i in range(200)), "en")],
                                  "doc_id long, text string, lang string")
    got = quality_rules.judge_quality(docs.select("doc_id", "text", "lang").unionByName(greek).unionByName(noise))
    small = got.where("doc_id >= 1000000 AND NOT base_failed").agg(F.count("*"), F.count_if("kept")).first()
    assert small[1] >= 0.97 * small[0] > 0
    assert got.where("doc_id = -1 AND NOT base_failed AND NOT kept").count() == 1


def test_words_in_random_order_are_rejected(spark):
    """A made-up language of 300 words, each followed by one of four others."""
    rng = np.random.default_rng(3)
    follows, rows = rng.integers(0, 300, (300, 4)), []
    for number in range(400):
        words = [number % 300]
        while len(words) < 120:
            words.append(int(follows[words[-1], rng.integers(4)]))
        rows.append((number, " ".join(f"w{w}" for w in words), "xx"))
    mixed = [" ".join(rng.permutation(rows[7 * i][1].split())) for i in range(12)]
    rows += [(1000 + i, text, "xx") for i, text in enumerate(mixed + mixed[:3] * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = quality_rules.judge_quality(docs.repartition(5)).where("NOT base_failed").cache()
    assert got.where("doc_id < 1000 AND kept").count() >= 0.99 * got.where("doc_id < 1000").count() > 300
    assert got.where("doc_id >= 1000 AND kept").isEmpty() and got.where("doc_id >= 1000").count() == 24


def test_word_order_equals_a_count_of_all_pairs(spark):
    """Made-up texts, one of them twice."""
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{w}" for w in rng.integers(0, 12, rng.integers(0, 40))) for _ in range(30)]
    texts += [texts[0], None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("xx"))
    model = quality_rules.fit_language_model(docs)
    for most in (1, 1 << 21):
        got = {r["doc_id"]: r["order"] for r in quality_rules.measure(
            docs, model, job_folder(spark, "test"), most_words=most).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            others = [(t or "").split() for t in texts if t != text]
            words = Counter(w for t in others for w in t)
            pairs = Counter(p for t in others for p in zip(t, t[1:]))
            own = (text or "").split()
            gains = [math.log10((pairs[a, b] + 1) / (words[a] * words[b] / words.total() + 1))
                     for a, b in zip(own, own[1:])]
            assert got[i] == pytest.approx(sum(gains) / max(len(gains), 1), abs=1e-9)


def test_model_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    model = quality_rules.KneserNey(rng.integers(0, 1 << 24, 500), rng.integers(1, 9, 500))
    for context in (int(model.keys[4][0] >> 6), 12345):
        assert model.of((context << 6) + np.arange(64)).sum() == pytest.approx(1)


def test_classifier_on_held_out_labels(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    got = quality_classifier.classify(docs, labels.where("doc_id % 4 > 0")).select("doc_id", "kept")
    right = got.join(labels.where("doc_id % 4 = 0"), "doc_id").agg(
        F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.93


def test_classifier_with_odd_rows(docs, labels):
    assert quality_classifier.classify(docs, labels).count() == len(TEXTS) + 1
    assert quality_classifier.classify(docs, labels.limit(0)).where("NOT kept").isEmpty()
    assert quality_classifier.classify(docs.limit(0), labels).isEmpty()


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>" + "copy " * 50
    rows = [(3, "http://a/ b", long), (1, None, long), (2, "http://c", "short"), (4, "http://c", "short"),
            (5, "http://d/%20", None), (6, "", "café" * 70_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("key", F.lit(1))
    index = archives.write_archives(pages.repartition(2), str(tmp_path))
    got = {int(r["record_id"]): r for r in archives.read_archives(index, str(tmp_path)).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items() if i in (1, 3, 4)} == {
        1: ("response", None), 3: ("revisit", "1"), 4: ("response", None)}
    for number, _, html in rows:
        data = (html or "").encode()
        assert got[number]["payload_digest"] == hashlib.sha256(data).hexdigest()
        assert got[number]["payload_bytes"] == len(data)
        assert got[number]["payload"] == (None if number == 3 else data)
    one = archives.read_archives(index.where("record_id = '2'"), str(tmp_path)).collect()
    assert [r["payload"] for r in one] == [b"short"]
    assert archives.write_archives(pages.limit(0), str(tmp_path / "none")).isEmpty()


def test_url_rules_and_list(spark):
    rules = [("allow", "org/"), ("block", "bad.org/x")]
    urls = ["http://a.bad.org/xy", "http://BAD.org/y", "http://notbad.org/x", "https://www.spam.net/p/?utm_a=1#f",
            "http://spam.net:80/p", "http://spam.net/q", "spam.net/p", None, "http://x.org?/x", "http://org"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    pages = pages.withColumn("host", F.lit("clash")).withColumn("block", F.lit(0))
    listed = spark.createDataFrame([("http://spam.net/p",), (None,)], "url string")
    got = url_filter.filter_urls(pages, listed, rules).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in got] == [
        ("bad.org/x", "block"), ("org/", "allow"), ("org/", "allow"), (None, "block"), (None, "block"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert url_filter.filter_urls(pages, listed.limit(0), rules).where("rule IS NULL AND verdict = 'block'").isEmpty()


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    codes = rng.integers(-2**63, 2**63 - 1, 300)
    codes[100:200] = codes[100]
    rows = [(i, int(c)) for i, c in enumerate(codes)]
    frame = spark.createDataFrame(rows + [(None, 5), (999, None), rows[7]], "id long, code long")
    got = code_search.nearest_codes(frame, frame.where("id % 50 = 0"), 3)
    for query in range(0, 300, 50):
        best = sorted((((rows[query][1] ^ c) % 2**64).bit_count(), i) for i, c in rows)[:3]
        found = got.where(F.col("query_id") == query).orderBy("rank").collect()
        assert [(r["distance"], r["id"]) for r in found] == best


def test_rows_with_repeated_or_missing_ids_lose_only_copies(spark):
    other = BASE.replace("word", "other")
    rows = [(1, BASE), (1, other), (None, BASE), (None, other), (None, other + " " + BASE), (0, BASE)]
    got = distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {tuple(r) for r in got.collect()} == {(0, BASE), (1, other), (None, other + " " + BASE)}
    assert got.count() == 3


def test_quality_stages_judge_rows_not_ids(spark):
    """Made-up texts: good and bad ones share an id or have none."""
    good = [" ".join(f"word{(i * k) % 97}" for k in range(1, 80)) for i in range(1, 41)]
    rows = [(None if i % 2 else 7, text, "en", "s") for i, text in enumerate(good)]
    rows += [(7, "too short", "en", "s"), (None, "short as well", "en", None), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    left = well_worded_documents(spark, docs.withColumn("_extra", F.lit(1)), "")
    assert left.columns == [*docs.columns, "_extra"]
    assert sorted(r["text"] for r in left.collect()) == sorted(good)


def test_sign_codes_take_whole_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=n).tolist() for n in (64, 3, 65, 200, 128)] + [[], [None, 1.0, 0.0, -2.0]]
    got = spark.createDataFrame([(i, v) for i, v in enumerate([*vectors, None])], "id long, v array<double>"
                                ).select("id", code_search.sign_code("v").alias("code")).collect()
    codes = {r["id"]: r["code"] for r in got}
    assert codes.pop(len(vectors)) is None
    for i, vector in enumerate(vectors):
        bits = [sum(x or 0.0 for x in vector[j::64]) > 0 for j in range(64)]
        assert codes[i] & (2**64 - 1) == sum(1 << j for j, bit in enumerate(bits) if bit)


def test_stages_take_odd_and_empty_tables(spark, docs, labels, tmp_path):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    table = docs.select("doc_id", "text", "lang", "source").withColumn("n_chars", F.length("text").cast("long"))
    table = table.unionByName(spark.createDataFrame([(None, BASE, None, None, 9)], table.schema))
    for _, stage in STAGES:
        kept = stage(spark, table, str(tmp_path))
        assert kept.count() > 0 and stage(spark, table.limit(0), str(tmp_path)).count() == 0
        if "sequence_id" not in kept.columns:
            assert kept.columns == table.columns
