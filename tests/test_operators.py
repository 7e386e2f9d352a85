"""Operators on small hand-built tables, including partition-independence checks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from clicklens.functions.remarks import share_remark
from clicklens.operators.indexing import position_within, with_index, zip_by_position
from clicklens.operators.keyed import (aggregate_by_key, cogroup, combine_by_key, fold_by_key,
                                       group_by_expr)
from clicklens.operators.layout import collect_buckets, layout_by_expr, layout_by_range
from clicklens.operators.ranking import top_k, top_k_per_group, top_k_with_ties


def test_with_index_is_gap_free_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") % 37).alias("k"), F.col("id").alias("v"))
    for parts in (1, 3, 16):
        got = with_index(df.repartition(parts), ["k", "v"], "idx", partitions=5).collect()
        assert sorted(r["idx"] for r in got) == list(range(1000))
        ordered = [(r["k"], r["v"]) for r in sorted(got, key=lambda r: r["idx"])]
        assert ordered == sorted(ordered)


def test_with_index_spreads_equal_keys(spark):
    df = spark.range(0, 500).select(F.lit(1).alias("k"))
    got = with_index(df, ["k"], "idx", partitions=4)
    assert sorted(r["idx"] for r in got.collect()) == list(range(500))


def test_position_within_and_zip(spark):
    df = spark.createDataFrame([("a", 5), ("a", 3), ("b", 9), ("a", 4), ("b", 1)], "g string, v long")
    got = {(r["g"], r["v"]): r["pos"] for r in position_within(df, ["g"], ["v"]).collect()}
    assert got == {("a", 3): 0, ("a", 4): 1, ("a", 5): 2, ("b", 1): 0, ("b", 9): 1}
    left = spark.createDataFrame([(x,) for x in [1, 2, 3, 4]], "x long")
    right = spark.createDataFrame([(x,) for x in [3, 4, 5, 6]], "y long")
    pairs = sorted(tuple(r) for r in zip_by_position(left, right, ["x"], ["y"], "x", "y").collect())
    assert pairs == [(0, 1, 3), (1, 2, 4), (2, 3, 5), (3, 4, 6)]


def test_fold_combine_aggregate_by_bucket(spark):
    rows = [("a", 1, 0, 0), ("c", 3, 0, 1), ("b", 2, 1, 2), ("c", 3, 1, 3), ("a", 1, 1, 4)]
    df = spark.createDataFrame(rows, "k string, v long, bucket int, o long")
    fold = {r["k"]: r["n"] for r in fold_by_key(df, ["k"], "v", 5, "bucket").collect()}
    assert fold == {"a": 12, "b": 7, "c": 16}
    comb = {r["k"]: r["n"] for r in combine_by_key(df, ["k"], "v", "bucket", "o",
                                                    lambda first: F.lit(5)).collect()}
    assert comb == {"a": 10, "b": 5, "c": 10}
    strings = aggregate_by_key(df, ["k"], "bucket",
                               F.concat(F.lit("hello:"), F.concat_ws("", F.collect_list(
                                   F.col("v").cast("string")))), sep="|")
    assert {r["k"]: r["value"] for r in strings.collect()} == {
        "a": "hello:1|hello:1", "b": "hello:2", "c": "hello:3|hello:3"}


def test_group_by_expr_and_cogroup(spark):
    words = spark.createDataFrame([(w,) for w in ["Hello", "hive", "hbase", "Hadoop"]], "w string")
    got = {r["key"]: r["values"] for r in group_by_expr(words, F.substring("w", 1, 1), "w").collect()}
    assert got == {"H": ["Hadoop", "Hello"], "h": ["hbase", "hive"]}
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (5, "e"), (1, "aa"), (2, "bb")],
                                 "k int, v string")
    right = spark.createDataFrame([(1, "a1"), (2, "b1"), (3, "c1"), (4, "d1"), (3, "c11"),
                                   (4, "d11")], "k int, v string")
    got = {r["k"]: (r["left"], r["right"]) for r in cogroup(left, right, "k", "v", "v").collect()}
    assert got == {1: (["a", "aa"], ["a1"]), 2: (["b", "bb"], ["b1"]), 3: (["c"], ["c1", "c11"]),
                   4: ([], ["d1", "d11"]), 5: (["e"], [])}


def test_rankings(spark):
    df = spark.createDataFrame([("x", n, i) for i, n in enumerate([9, 7, 5, 5, 2])],
                               "g string, n long, i long")
    ties = top_k_with_ties(df, ["g"], [F.desc("n")], 3).collect()
    assert sorted(r["rank"] for r in ties) == [1, 2, 3, 3]
    assert [r["n"] for r in top_k(df, [F.desc("n"), F.asc("i")], 2).collect()] == [9, 7]
    assert top_k_per_group(df, ["g"], [F.desc("n")], 2).count() == 2


def test_share_remark(spark):
    counts = spark.createDataFrame(
        [("g1", "A", 5), ("g1", "B", 3), ("g1", "C", 1), ("g1", "D", 1),
         ("g2", "A", 2), ("g2", "B", 1), ("g3", "A", 1), ("g4", "Z", 1), ("g4", "Y", 1),
         ("g4", "X", 1)], "g string, city string, n long")
    got = {r["g"]: r["result"] for r in share_remark(counts, ["g"], "city").collect()}
    assert got == {"g1": "A50.00% B30.00% 其他20.00%", "g2": "A66.67% B33.33% 其他0.00%",
                   "g3": "A100.00% 其他0.00%", "g4": "X33.33% Y33.33% 其他33.33%"}
    compact = share_remark(counts.where("g = 'g1'"), ["g"], "city", sep="").first()["result"]
    assert compact == "A50.00%B30.00%其他20.00%"


def test_layouts(spark):
    ages = spark.createDataFrame([(a,) for a in [21, 16, 31, 21, 22, 21, None]], "age int")
    parts = layout_by_expr(ages, F.col("age"), 2).withColumn("p", F.spark_partition_id())
    got = sorted((r["p"], r["age"] if r["age"] is not None else -1) for r in parts.collect())
    assert got == [(0, -1), (0, 16), (0, 22), (1, 21), (1, 21), (1, 21), (1, 31)]
    ranged = layout_by_range(spark.range(100), ["id"], 4).withColumn("p", F.spark_partition_id())
    spans = ranged.groupBy("p").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).orderBy("lo")
    bounds = [(r["lo"], r["hi"]) for r in spans.collect()]
    assert all(a[1] < b[0] for a, b in zip(bounds, bounds[1:]))
    glom = collect_buckets(spark.createDataFrame([(0, 1, 2), (0, 0, 1), (1, 0, 3)],
                                                 "b int, o int, v int"), "b", "o", "v")
    assert {r["b"]: r["values"] for r in glom.collect()} == {0: [1, 2], 1: [3]}


def test_set_operations(spark):
    from clicklens.operators.setops import intersect, subtract, union_all
    a = spark.createDataFrame([(x,) for x in [1, 1, 3, 3, None]], "v int")
    b = spark.createDataFrame([(x,) for x in [3, None]], "v int")
    assert sorted(r["v"] for r in subtract(a, b).collect()) == [1, 1]
    c = spark.createDataFrame([(x,) for x in [1, 2, 3, 4]], "v int")
    d = spark.createDataFrame([(x,) for x in [3, 4, 5, 6]], "v int")
    assert sorted(r["v"] for r in union_all(c, d).collect()) == [1, 2, 3, 3, 4, 4, 5, 6]
    assert sorted(r["v"] for r in intersect(c, d).collect()) == [3, 4]
    assert sorted(r["v"] for r in subtract(c, d).collect()) == [1, 2]


def test_joins_and_mixed_flatten(spark):
    from clicklens.functions.text import flatten_mixed
    from clicklens.operators.joins import left_join_fill, semi_join
    keys = spark.createDataFrame([("a",), ("b",), ("f",), ("c",)], "k string")
    clicks = spark.createDataFrame([("a", 1), ("b", 2)], "k string, clicks long")
    orders = spark.createDataFrame([("c", 5)], "k string, orders long")
    got = {r["k"]: (r["clicks"], r["orders"])
           for r in left_join_fill(keys, [clicks, orders], ["k"]).collect()}
    assert got == {"a": (1, 0), "b": (2, 0), "f": (0, 0), "c": (0, 5)}
    nums = spark.range(1, 11).withColumnRenamed("id", "v")
    look = spark.range(5, 11).withColumnRenamed("id", "v")
    assert sorted(r["v"] for r in semi_join(nums, look, ["v"], small=True).collect()) == list(
        range(5, 11))
    mixed = spark.createDataFrame([("[1,2]",), ("3",), ("[4,5]",)], "j string")
    flat = mixed.select(F.explode(flatten_mixed("j")).alias("x"))
    assert sorted(r["x"] for r in flat.collect()) == [1, 2, 3, 4, 5]


def test_registered_functions_from_sql(spark):
    from clicklens.functions.udfs import register_greeting, register_scalar

    def shout(s: pd.Series) -> pd.Series:
        return s.str.upper() + "!"

    register_scalar(spark, "shout", shout, "string")
    register_greeting(spark, "hello_to")
    spark.createDataFrame([("ann",), (None,)], "name string").createOrReplaceTempView("names")
    got = spark.sql("SELECT shout(name) AS s, hello_to(name) AS g FROM names").collect()
    assert sorted((r["s"] or "", r["g"]) for r in got) == [("", "hello:null"),
                                                          ("ANN!", "hello:ann")]


def test_registered_aggregate_merges_partial_states(spark):
    from clicklens.functions.udfs import aggregate_by_group_sql, register_state_aggregate

    def spread(low: pd.Series, high: pd.Series) -> float:
        return float(high.max() - low.min())

    register_state_aggregate(spark, "spread", spread, "double")
    spark.createDataFrame([("a", 3), ("a", 10), ("b", 4), (None, 1), (None, 2)],
                          "k string, v int").createOrReplaceTempView("measured")
    text = aggregate_by_group_sql("measured", "k", "spread", {"low": "min(v)", "high": "max(v)"})
    assert {r["k"]: r["result"] for r in spark.sql(text).collect()} == {"a": 7.0, "b": 0.0, None: 1.0}


def test_any_aggregate_is_called_from_sql_beside_a_row_count(spark):
    """A weighted median and a list of modes, called in one statement on two columns."""
    from clicklens.functions.udfs import register_aggregate

    def median(values, counts):
        return float(values.repeat(counts).median()) if len(values) else None

    register_aggregate(spark, "middle", median, "double")
    register_aggregate(spark, "modes", lambda v, n: v[n == n.max()].tolist(), "array<string>")
    rows = [("a", 1.0, "x"), ("a", 1.0, "y"), ("a", 9.0, "x"), ("a", 2.0, "y"), ("a", None, "z"),
            ("b", None, None), (None, 5.0, "q")]
    spark.createDataFrame(rows, "k string, v double, w string").createOrReplaceTempView("sold")
    got = spark.sql("""
        SELECT k, sum(n) AS n, middle(collect_list(struct(v, n))) AS v,
               modes(collect_list(struct(w, n))) AS w
        FROM (SELECT k, v, w, count(*) AS n FROM sold GROUP BY k, v, w) GROUP BY k""")
    assert {r["k"]: (r["n"], r["v"], r["w"]) for r in got.collect()} == {
        "a": (5, 1.5, ["x", "y"]), "b": (1, None, []), None: (1, 5.0, ["q"])}


def test_next_rows_cross_the_parts_of_a_group(spark):
    """Groups, one of them NULL, cut into parts of ten, against a sort of each group."""
    import random

    from clicklens.operators.indexing import with_next

    numbers = random.Random(4).sample(range(300), 120)
    rows = [(None if n % 5 == 0 else n % 3, n, f"v{n}" if n % 7 else None) for n in numbers]
    frame = spark.createDataFrame(rows, "k long, t long, v string").repartition(4)
    got = with_next(frame, ["k"], F.floor(F.col("t") / 10), ["t"], {"next_t": "t", "next_v": "v"})
    expected = {}
    for k in {row[0] for row in rows}:
        group = sorted((row for row in rows if row[0] == k), key=lambda row: row[1])
        expected |= {a[1]: (a[0], a[2], b[1], b[2]) for a, b in zip(group, [*group[1:], (None,) * 3])}
    assert {r["t"]: (r["k"], r["v"], r["next_t"], r["next_v"]) for r in got.collect()} == expected
