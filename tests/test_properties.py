"""Property tests against brute-force Python versions of the same rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicklens.functions.text import java_split
from clicklens.operators.indexing import with_index


def java_split_reference(text: str, sep: str) -> list[str]:
    """Java's String.split with a literal separator and no limit."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


lines = st.lists(st.text(alphabet="ab ,\t_", max_size=12), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(lines)
def test_java_split_matches_java_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for sep in (" ", ",", "_"):
        got = {r["i"]: r["parts"] for r in df.select("i", java_split("t", sep).alias("parts")
                                                     ).collect()}
        assert got == {i: java_split_reference(t, sep) for i, t in enumerate(texts)}


rows = st.lists(st.tuples(st.integers(0, 5), st.integers(-3, 3)), min_size=1, max_size=60)


@settings(max_examples=6, deadline=None)
@given(rows, st.integers(1, 6))
def test_with_index_matches_sorted_order(spark, data, parts):
    df = spark.createDataFrame(data, "a int, b int").repartition(parts)
    got = with_index(df, ["a", F.desc("b")], "idx", partitions=3).collect()
    assert sorted(r["idx"] for r in got) == list(range(len(data)))
    in_order = [(r["a"], r["b"]) for r in sorted(got, key=lambda r: r["idx"])]
    assert in_order == sorted(data, key=lambda x: (x[0], -x[1]))
