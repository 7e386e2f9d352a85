"""The prefix trie against a trie built turn by turn. All conversations are made up."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm.prefix_trie import id_list_digests, prefix_trie, shared_prefixes

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def expected(rows):
    members, ends = defaultdict(list), defaultdict(list)
    for key, turns in rows:
        if key is not None:
            path = tuple((role or "", text or "") for role, text in turns or ())
            ends[path].append(key)
            for depth in range(len(path) + 1):
                members[path[:depth]].append(key)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        if path:
            for total, own in ((children, 1), (leaves, leaves[path]), (saved, saved[path])):
                total[path[:-1]] += own
    return sorted((min(own), len(path), min(members[path[:-1]]) if path else -1, len(own), children[path],
                   leaves[path], saved[path], ",".join(map(str, sorted(ends[path]))))
                  for path, own in members.items())


def conversations():
    rng = np.random.default_rng(5)
    # Few different turns, so that many openings are shared; lengths up to 40.
    rows = [(i, [("user" if d % 2 else "bot", "aé中"[:1 + rng.integers(3)]) for d in range(rng.integers(0, 7))])
            for i in range(300)]
    same = [("user", f"turn {d}") for d in range(40)]
    rows += [(1000 + i, same) for i in range(50)] + [(2000 + i, same[:i]) for i in range(40)]
    return rows + [(3000, None), (3001, []), (3002, [(None, None)]), (3003, [("", "")]), (None, same)]


@pytest.mark.parametrize("most_turns", [64, 1 << 20])
def test_trie_equals_one_built_turn_by_turn(spark, most_turns):
    rows = conversations()
    frame = (spark.createDataFrame(rows, SCHEMA).repartition(5)
             .select("*", *(F.lit("clash").alias(c) for c in ("path", "end_id", "above", "depth"))))
    nodes, ends = prefix_trie(frame, most_turns=most_turns)
    ended = defaultdict(list)
    for row in ends.collect():
        ended[row["end_id"]].append(row["conv_id"])
    got = sorted((r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"],
                  r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"],
                  ",".join(map(str, sorted(ended.get(r["end_id"], []))))) for r in nodes.collect())
    assert got == expected(rows)


def test_digests_and_empty_table(spark):
    rows = [(1, [("user", "x")]), (2, [("user", "x")]), (3, [("user", "x"), ("bot", "y")])]
    got = {r["depth"]: r["ends_sha256"] for r in shared_prefixes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {d: hashlib.sha256(ids).hexdigest() for d, ids in enumerate([b"", b"1,2", b"3"])}
    assert shared_prefixes(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_digest_of_a_large_group_goes_run_by_run(spark):
    ids = [-70_000, -1, 0, 9, 10, 65_535, 65_536, 1 << 40]
    got = id_list_digests(spark.createDataFrame([(7, i) for i in ids] + [(8, 1)], "g long, id long"), "g", "id")
    assert {r["g"]: r["ids_sha256"] for r in got.collect()} == {
        7: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), 8: hashlib.sha256(b"1").hexdigest()}
