"""Hard negatives against a search of all rows. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def expected(rows, anchors, scale=256):
    def usable(row):
        return None not in row and all(x is not None and math.isfinite(x) for x in row[2])

    whole = [(key, label, [math.floor(scale * float(np.float32(x))) for x in vector])
             for key, label, vector in filter(usable, rows)]
    found = []
    for key, label, anchor in sorted({r[0]: r for r in whole if r[0] in anchors}.values()):
        scores = sorted((-sum(a * b for a, b in zip(anchor, v)), k, own) for k, own, v in whole)
        for least, positive, _ in [s for s in scores if s[2] == label and s[1] != key][:5]:
            fits = [(k, -s) for s, k, own in scores if own != label and 80 * -least <= 100 * -s <= 100 * -least]
            found += [(key, positive, i + 1, k, -least, s) for i, (k, s) in enumerate(fits[:5])]
    return sorted(found)


def vectors():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(4, 20))
    rows = [(i, int(rng.integers(4)), (centres[i % 4] + rng.normal(size=20) / 2).tolist()) for i in range(400)]
    rows += [(500 + i, i % 3, centres[0].tolist()) for i in range(40)]  # ties
    rows += [(600, None, [1.0]), (601, 1, None), (602, 1, [1.0, None]), (603, 1, [float("nan")]),
             (604, 2, [float("inf")]), (605, 9, [1.0, 2.0]), (606, 1, []), (607, 3, [1.0] * 25), (None, 1, [1.0])]
    return rows + rows[500 - 90:420]


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 50, "most_anchors": 20}])
def test_equals_a_search_of_all_rows(spark, sizes):
    rows = vectors()
    frame = (spark.createDataFrame(rows, SCHEMA).repartition(3)
             .select("*", *(F.lit("clash").alias(c) for c in ("id", "vector", "score", "anchor", "rank"))))
    anchors = set(range(0, 700, 9)) | {605, 606, 607}
    got = hard_negatives(frame, frame.where(F.col("vec_id").isin(*anchors)), **sizes)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, anchors)


def test_large_components_are_exact(spark):
    rows = [(0, 1, [3e6, 1.0]), (1, 1, [3e6, 5.0]), (2, 2, [3e6, 3.0]), (3, 2, [3e6, 4.0]), (4, 2, [3e6, 6.0])]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in hard_negatives(frame, frame.where("vec_id = 0")).collect())
    assert got == expected(rows, {0}) and [r[3] for r in got] == [3, 2]


def test_no_rows_and_no_anchors(spark):
    frame = spark.createDataFrame(vectors(), SCHEMA)
    assert hard_negatives(frame, frame.limit(0)).isEmpty()
    assert hard_negatives(frame.limit(0), frame.limit(0)).isEmpty()
