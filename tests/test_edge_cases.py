"""Inputs at the edges of the rules, with expected rows written by hand."""

from __future__ import annotations

import glob
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clicklens.functions.text import id_list, percent
from clicklens.operators.indexing import position_within
from clicklens.operators.keyed import cogroup
from clicklens.plans import activity, categories, ingest, sessions, users
from clicklens.sources.actions import user_actions
from clicklens.sources.employees import parse_employee_json
from clicklens.streaming import actions as action_streams

NOON = datetime(2024, 3, 1, 12)


def action(user=1, session="s", time="2024-03-01 10:00:00", keyword="null", category=-1, product=-1,
           orders="null", pays="null", city=1, end=""):
    """A made-up log line."""
    return (f"{time[:10]}_{user}_{session}_1_{time}_{keyword}_{category}_{product}_{orders}_{orders}_"
            f"{pays}_{pays}_{city}{end}")


def log(spark, *lines):
    rows = [line if isinstance(line, tuple) else (line, NOON) for line in lines]
    return spark.createDataFrame(rows, "line string, received_at timestamp")


def test_ids_may_have_as_many_digits_as_fit(spark):
    biggest = 2**63 - 1
    got = user_actions(log(spark, action(user=biggest), action(user=biggest + 1))).collect()
    assert [row["user_id"] for row in got] == [biggest]
    ids = spark.range(1).select(id_list(F.lit(f"1,{biggest + 1},{biggest},")).alias("ids")).first()
    assert ids["ids"] == [1, biggest]


def test_percent_rounds_exact_ties_to_even(spark):
    parts = [(3, 4000, "0.08%"), (1, 4000, "0.02%"), (1, 20000, "0.00%"), (1, 32, "3.12%"),
             (2, 3, "66.67%"), (5, 5, "100.00%"), (0, 7, "0.00%")]
    got = spark.createDataFrame(parts, "n long, total long, text string").select(
        "text", percent("n", "total").alias("got")).collect()
    assert [row["got"] for row in got] == [row["text"] for row in got]


def test_distinct_actions_ignore_endings_and_extra_fields_but_not_doubled_returns(spark):
    early = NOON - timedelta(hours=1)
    got = ingest.dedupe_user_actions(log(
        spark, action(), (action(end="\r"), early), action(end="_extra"), action(2, end="\r\r"))).collect()
    assert [(row["user_id"], row["received_at"]) for row in got] == [(1, early)]


def test_text_after_a_json_object_is_rejected(spark):
    texts = ['{"name":"A","salary":1}', ' {"name":"A"} ', '{"name":"A"} x', '{"a":1} {"b":2}',
             '{"a":1},{"b":2}', '{"a":1}] {"b":2}', '{"a":1}} {', '{"a":1,"a":2}', "[1]", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "json string")
    valid = parse_employee_json(rows).where("reject_reason IS NULL").collect()
    assert [row["json"] for row in valid] == texts[:2]


def test_sample_is_the_same_in_other_partitions(spark):
    rows = spark.range(20_000).withColumn("text", F.col("id").cast("string"))
    one = [ingest.sample_actions(rows.repartition(n), 5).groupBy("id").count() for n in (4, 8)]
    assert one[0].exceptAll(one[1]).isEmpty() and one[1].exceptAll(one[0]).isEmpty()
    total, most = one[0].agg(F.sum("count"), F.max("count")).first()
    assert abs(total - 10_000) < 300 and most > 2


def test_city_files_are_as_many_as_asked_for(spark, tmp_path):
    rows = spark.range(400).select("id", (F.col("id") % 45).alias("city_id"))
    ingest.write_actions_by_city_hash(rows, str(tmp_path / "out"), 40)
    files = glob.glob(str(tmp_path / "out" / "*.parquet"))
    assert len(files) == 40
    places = (spark.read.parquet(str(tmp_path / "out"))
              .select("city_id", F.input_file_name().alias("file")).distinct())
    assert places.count() == 45


def test_a_day_stays_open_until_a_later_one_arrives(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("target", "rejected", "ledger")]
    first = log(spark, action(1), (action(2), NOON + timedelta(days=1)))
    assert len(ingest.incremental_action_load(first, *paths)) == 2
    more = first.unionByName(log(spark, (action(3), NOON + timedelta(days=1, hours=1)),
                                 (action(4), NOON + timedelta(days=2))))
    assert ingest.incremental_action_load(more, *paths) == ["2024-03-02", "2024-03-03"]
    assert sorted(r["user_id"] for r in spark.read.parquet(paths[0]).collect()) == [1, 2, 3, 4]


def test_null_keys_and_values_are_kept(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), ("a", None)], "k string, v long")
    got = {(r["k"], r["v"], r["pos"]) for r in position_within(rows, ["k"], ["v"]).collect()}
    assert got == {(None, 1, 0), (None, 2, 1), ("a", None, 0)}
    both = {r["k"]: (r["left"], r["right"]) for r in cogroup(rows, rows.limit(0), "k", "v", "v").collect()}
    assert both == {None: ([1, 2], []), "a": ([None], [])}


def test_hourly_clicks_with_a_watermark(spark, tmp_path):
    log(spark, action(category=4, product=5)).write.parquet(str(tmp_path / "in" / "f"))
    stream = action_streams.log_stream(spark, str(tmp_path / "in" / "*"))
    action_streams.run_hourly_category_clicks(stream, str(tmp_path / "out"), str(tmp_path / "ck"),
                                              watermark="2 hours").awaitTermination()
    row = action_streams.hourly_category_click_results(spark, str(tmp_path / "out")).first()
    assert (row["window_start"], row["category_id"], row["clicks"]) == (datetime(2024, 3, 1, 10), 4, 1)


@pytest.mark.parametrize("report", [activity.busiest_user_share, categories.category_action_counts,
                                    sessions.page_jump_conversion, users.user_profiles])
def test_reports_read_the_log_once(spark, tmp_path, report):
    log(spark, action(category=4)).write.parquet(str(tmp_path / "log"))
    result = report(user_actions(spark.read.parquet(str(tmp_path / "log"))))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Scan parquet") == 1, plan


def test_visits_end_after_more_than_thirty_minutes(spark):
    rows = [("1.1.1.1", datetime(2024, 3, 1, 23, 45), "/b"), ("1.1.1.1", datetime(2024, 3, 2, 0, 15), "/a"),
            ("1.1.1.1", datetime(2024, 3, 2, 0, 45, 1), "/z"), ("1.1.1.1", datetime(2024, 3, 2, 0, 45, 1), "/c")]
    got = users.web_log_visits(spark.createDataFrame(
        rows, "ip string, request_time timestamp_ntz, url string")).orderBy("visit_start").collect()
    assert [(r["hits"], r["entry_url"], r["exit_url"]) for r in got] == [(2, "/b", "/a"), (2, "/c", "/c")]


def test_unpaid_items_need_a_payment_after_the_last_order(spark):
    later = "2024-03-01 11:00:00"
    actions = user_actions(log(spark, action(orders="1,2,3"), action(pays="1"), action(time=later, orders="2"),
                               action(pays="2")))
    products = spark.createDataFrame([(2, "two")], "product_id long, product_name string")
    got = {(r["product_id"], r["product_name"], r["last_paid_at"] is None)
           for r in users.unpaid_order_items(actions, products).collect()}
    assert got == {(2, "two", False), (3, None, True)}


def test_profiles_of_users_without_clicks_and_of_no_user(spark):
    lines = [action(1, city=5), action(1, city=4), action(1, city=4, end="_extra"), action(2, category=9),
             action(2, category=7), action(2, category=7, time="2024-03-02 10:00:00", city=3)]
    actions = user_actions(log(spark, *lines, lines[0]))
    nobody = actions.where("user_id = 2").withColumn("user_id", F.lit(None).cast("long"))
    got = {r["user_id"]: (r["clicks"], r["active_days"], r["top_category_id"], r["main_city_id"])
           for r in users.user_profiles(actions.unionByName(nobody)).collect()}
    assert got == {1: (0, 1, None, 4), 2: (3, 2, 7, 1), None: (3, 2, None, None)}
