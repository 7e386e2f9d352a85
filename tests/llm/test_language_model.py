"""Scores of the interpolated model against one built token by token. All texts are made up."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm.language_model import count_grams, score_texts


def learn(events, buckets):
    """Weights by expectation-maximisation over single events (bucket, higher, lower)."""
    weight = {b: 0.5 for b in buckets}
    for _ in range(40):
        share = Counter()
        for bucket, higher, lower in events:
            both = weight[bucket] * higher + (1 - weight[bucket]) * lower
            share[bucket] += weight[bucket] * higher / both
        total = Counter(bucket for bucket, _, _ in events)
        weight |= {b: min(max(share[b] / n, 0.0), 0.9999) for b, n in total.items()}
    return weight


def expected(texts, held_out, deleted):
    tokens = [(None, *(text or "").lower().split(), "<end>") for text in texts]
    words, pairs = ([Counter(), Counter()] for _ in range(2))
    for i, text in enumerate(tokens):
        if i not in held_out:
            words[i in deleted].update(text)
            pairs[i in deleted].update(zip(text, text[1:]))
    count = lambda counter, gram: counter[0][gram] + counter[1][gram]
    kept = sum(n for word, n in words[0].items() if word)
    kinds = len([word for word in words[0] if word])
    single = learn([(0, words[0][w] / kept, 1 / (kinds + 1)) for w, n in words[1].items() if w for _ in range(n)], [0])[0]
    part = lambda n, total, distinct: single * n / total + (1 - single) / (distinct + 1)
    digits = lambda n: math.frexp(n)[1]
    events = [(digits(words[0][a]), pairs[0][a, b] / max(words[0][a], 1), part(words[0][b], kept, kinds))
              for (a, b), n in pairs[1].items() for _ in range(n)]
    learned = learn(events, {e[0] for e in events})
    weight = lambda n: np.interp(digits(n), sorted(learned), [learned[b] for b in sorted(learned)]) if n else 0.0
    total, distinct = (sum(f) for f in ([words[0][w] + words[1][w] for w in words[0] | words[1] if w],
                                        [1 for w in words[0] | words[1] if w]))
    scores = []
    for text in tokens:
        score = 0.0
        for a, b in zip(text, text[1:]):
            own = weight(count(words, a))
            score += math.log10(own * count(pairs, (a, b)) / max(count(words, a), 1)
                                + (1 - own) * part(count(words, b), total, distinct))
        scores.append(score)
    return scores


# Weights are learned on all pairs, those with words outside the model included.
@pytest.mark.parametrize("most,near", [({}, 2e-3), ({"most_pairs": 5}, 2e-3), ({"most_words": 30, "most_pairs": 3}, 2e-3),
                                       ({"most_words": 6, "most_pairs": 3}, 2e-3), ({"most_words": 0}, 2e-3)])
def test_scores_equal_a_model_built_token_by_token(spark, most, near):
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{min(int(rng.exponential(6)), 30)}" for _ in range(rng.integers(0, 25))) for _ in range(300)]
    texts += [None, "", "only here", "W1 w2 never seen"]
    held_out = {i for i in range(len(texts)) if i % 7 == 2} | {len(texts) - 1}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    deleted = {r[0] for r in docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0).select("doc_id").collect()}
    got = {r["doc_id"]: r["score"] for r in score_texts(docs.repartition(3), F.col("doc_id").isin(held_out), **most).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(expected(texts, held_out, deleted), rel=near)


def test_counts_sent_back_grow_with_the_texts_only(spark):
    """A pair that all slices share gives each slice one count, not one for each other slice."""
    texts = spark.range(60).select((3 * (F.col("id") % 20)).alias("slice"), F.lit("same words here").alias("text"))
    counted = count_grams(texts, 1).select("slice", F.length("total").alias("size"), "tokens", "words").collect()
    assert sum(row["size"] for row in counted) == 5 * 20 * (4 + 4)  # 4 words and 4 pairs with the end
    assert sum(row["tokens"] for row in counted) == 60 * 4 and sum(row["words"] for row in counted) == 4
