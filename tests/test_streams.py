"""Streaming jobs on small hand-built feeds: windows, running totals, restart, late lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from clicklens.streaming import actions as action_streams
from clicklens.streaming.sinks import read_sink

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def naive(seconds: float) -> dt.datetime:
    """The UTC wall time of ``at(seconds)``, as collected timestamps come back."""
    return at(seconds).astimezone(dt.timezone.utc).replace(tzinfo=None)


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def counts(df, *keys):
    return {tuple(_plain(r[k]) for k in keys): r["n"] for r in df.collect()}


def test_action_streams(spark):
    folder = tempfile.mkdtemp(prefix="actions-")
    lines = ["2024-01-01_1_s1_1_2024-01-01 00:00:01_null_1_10_null_null_null_null_1",
             "2024-01-01_1_s1_2_2024-01-01 00:00:02_null_2_20_2_20_null_null_1",
             "broken line",
             "2024-01-01_2_s2_3_2024-01-01 01:00:03_null_-1_-1_3,3_30,31_null_null_2"]
    for i, line in enumerate(lines):
        (spark.createDataFrame([(line, T0)], action_streams.LOG_SCHEMA)
         .write.parquet(f"{folder}/landing/f{i}"))
    log = action_streams.log_stream(spark, f"{folder}/landing/*", max_files_per_trigger=2)
    for query in action_streams.run_category_counts(log, f"{folder}/c", f"{folder}/q",
                                                    f"{folder}/ck"):
        query.awaitTermination()
    got = {r["category_id"]: (r["clicks"], r["orders"], r["pays"])
           for r in action_streams.category_count_results(spark, f"{folder}/c").collect()}
    assert got == {1: (1, 0, 0), 2: (1, 0, 0), 3: (0, 2, 0)}
    assert [r["line"] for r in spark.read.parquet(f"{folder}/q").collect()] == ["broken line"]
    log = action_streams.log_stream(spark, f"{folder}/landing/*")
    action_streams.run_hourly_category_clicks(log, f"{folder}/h", f"{folder}/hk").awaitTermination()
    hourly = action_streams.hourly_category_click_results(spark, f"{folder}/h").collect()
    assert sorted((r["window_start"].hour, r["category_id"], r["clicks"]) for r in hourly) == [
        (0, 1, 1), (0, 2, 1)]


def test_sink_stays_compact_over_many_batches(spark):
    """A made-up job of 75 batches, stopped and restarted, with one batch written twice."""
    from clicklens.streaming.sinks import BatchSink, add_up, current_folders, merged_counts
    path = tempfile.mkdtemp(prefix="compact-") + "/sink"
    for batches in (range(0, 40), range(39, 75)):
        sink = BatchSink(path, merge=add_up(["k"], ["n"]))
        for i in batches:
            sink(spark.createDataFrame([("all", 1), (f"k{i % 3}", i)], "k string, n long").coalesce(1), i)
    assert [int(f[-12:]) for f in current_folders(spark, path)] == [63, 71, 72, 73, 74]
    assert {r["k"]: r["n"] for r in merged_counts(spark, path, ["k"], ["n"]).collect()} == {
        "all": 75, **{f"k{j}": sum(range(j, 75, 3)) for j in range(3)}}


def test_clean_actions_keep_the_first_delivery(spark):
    """Made-up lines: one delivered three times, the earliest in a later file; one broken."""
    folder = tempfile.mkdtemp(prefix="clean-")
    line = "2024-01-01_1_s1_1_2024-01-01 00:00:01_null_1_{}_null_null_null_null_{}"
    for i, rows in enumerate([[(line.format(10, 1), at(50)), ("broken", at(0))],
                              [(line.format(10, 1), at(20)), (line.format(99, 9), at(1))],
                              [(line.format(10, 1), at(80))]]):
        spark.createDataFrame(rows, action_streams.LOG_SCHEMA).write.parquet(f"{folder}/landing/f{i}")
        log = action_streams.log_stream(spark, f"{folder}/landing/*")
        action_streams.run_clean_actions(log, f"{folder}/t", f"{folder}/q", f"{folder}/c").awaitTermination()
    products = spark.createDataFrame([(10, "kettle")], "product_id long, product_name string")
    cities = spark.createDataFrame([(1, "Ashby", "north")], "city_id long, city_name string, area string")
    got = action_streams.clean_actions(spark, f"{folder}/t", products, cities).collect()
    assert sorted((r["click_product_id"], _plain(r["received_at"]), r["product_name"], r["area"]) for r in got) == [
        (10, naive(20), "kettle", "north"), (99, naive(1), None, None)]
    assert [r["line"] for r in read_sink(spark, f"{folder}/q").collect()] == ["broken"]
