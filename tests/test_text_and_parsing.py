"""Java-style splitting, percent rounding, and the user-action and web-log parsers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clicklens.functions.text import java_split, percent
from clicklens.plans.categories import (category_action_counts, independent_category_counts,
                                        top_categories, top_clicked_categories)
from clicklens.sources.access_log import parse_access_log, request_hours, request_urls
from clicklens.sources.actions import (format_action_line, parse_user_actions,
                                       rejected_user_actions, user_actions)
from clicklens.sources.employees import employee_records, rejected_employee_json
from clicklens.sources.json_records import load_undeclared_json

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Five made-up actions: line 2 is both a click and an order; category 3 is never clicked.
LINES = [
    "2024-01-01_1_s1_1_2024-01-01 00:00:01_null_1_10_null_null_null_null_1",
    "2024-01-01_1_s1_2_2024-01-01 00:00:02_null_2_20_2_20_null_null_1",
    "2024-01-01_2_s2_3_2024-01-01 00:00:03_null_-1_-1_3,3_30,31_null_null_2",
    "2024-01-01_2_s2_4_2024-01-01 00:00:04_null_-1_-1_null_null_1,3_10,30_2",
    "2024-01-01_2_s2_5_2024-01-01 00:00:05_shoes_-1_-1_null_null_null_null_2",
]


def raw_log(spark, lines):
    return spark.createDataFrame([(line, T0) for line in lines], "line string, received_at timestamp")


def test_java_split_semantics(spark):
    df = spark.createDataFrame([(",a,,b,,",), ("",), (",",), ("a",), (None,)], "s string")
    got = [r[0] for r in df.select(java_split("s", ",")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a"], None]
    words = spark.createDataFrame([(" x  y\t ",), ("   ",)], "s string")
    assert [r[0] for r in words.select(java_split("s", " ")).collect()] == [
        ["", "x", "", "y\t"], []]


def test_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 32), (2, 3), (1, 1), (0, 5)], "c long, n long")
    got = [r[0] for r in df.select(percent("c", "n")).collect()]
    assert got == ["3.12%", "66.67%", "100.00%", "0.00%"]


def test_first_kind_and_independent_counts(spark):
    actions = user_actions(raw_log(spark, LINES))
    first = {r["category_id"]: (r["clicks"], r["orders"], r["pays"])
             for r in category_action_counts(actions).collect()}
    assert first == {1: (1, 0, 1), 2: (1, 0, 0), 3: (0, 2, 1)}
    ranked = [(r["category_id"], r["rn"]) for r in top_categories(actions).collect()]
    assert ranked == [(1, 1), (2, 2), (3, 3)]
    both = {r["category_id"]: (r["clicks"], r["orders"], r["pays"])
            for r in independent_category_counts(actions).collect()}
    assert both == {1: (1, 0, 1), 2: (1, 1, 0), 3: (0, 2, 1)}
    clicked = [r["category_id"] for r in top_clicked_categories(actions).collect()]
    assert clicked == [2, 1]


def test_one_pattern_decides_ordinary_action_lines(spark):
    """Only a line that fails it is tested for long integers, which must fit in a bigint."""
    # Actions with long, short and broken ids, made up for the test.
    def line(user_id, end=""):
        return f"2024-03-01_{user_id}_s_5_2024-03-01 10:00:00_null_-1_-1_null_null_null_null_3{end}"

    largest = "9223372036854775807"
    good = [line(1), line("9" * 18), line(largest), line("-9223372036854775808"), line(1, "\r"),
            line(largest, "_more\r"), line(1, "_" + "9" * 30)]
    bad = [line("9223372036854775808"), line("9" * 30), line(1, "\r\r"), line(1, "x"), line(1, "\n")]
    raw = spark.createDataFrame([(text,) for text in good + bad], "line string")
    typed = user_actions(raw, keep_line=True)
    assert [row["line"] for row in typed.collect()] == good
    assert [row["city_id"] for row in typed.collect()] == [3] * len(good)
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE(line" in plan and "[0-9]{19}" not in plan and "regexp_replace" not in plan


def test_invalid_lines_are_quarantined_with_a_reason(spark):
    # Deliberately broken action lines, made up for the test.
    good = LINES[0]
    lines = [
        good + "\r",                                   # one trailing CR is removed
        good + "_extra_fields",                        # extra fields are ignored
        "2024-01-01_1_s1_1_2024-01-01 00:00:01_usb_c hub_1_10_null_null_null_null_1",
        "",                                            # empty line
        "2024-01-01_1_s1_1_2024-01-01 00:00",          # cut short
        "2024-02-30_1_s1_1_2024-01-01 00:00:01_null_1_10_null_null_null_null_1",
        "2024-01-01_1_s1_1_2024-01-01 00:00:01_null_1_10_3,,4_null_null_null_1",
        "2024-01-01_1_s1_1_2024-01-01 00:00:01_null_-1_-1_7,8,_70,80,_null_null_1",
        good + "\r\r",                                 # only one CR is removed
    ]
    raw = raw_log(spark, lines)
    valid = user_actions(raw, keep_line=True).collect()
    assert [r["line"] for r in valid] == [lines[0], lines[1], lines[7]]
    assert valid[2]["order_category_ids"] == "7,8,"
    assert valid[0]["click_category_id"] == 1 and valid[0]["search_keyword"] is None
    reasons = {r["line"]: r["reject_reason"] for r in rejected_user_actions(raw).collect()}
    assert reasons[lines[2]] == "bad click_category_id"
    assert reasons[lines[3]] == "fewer than 13 fields"
    assert reasons[lines[5]] == "bad date"
    assert reasons[lines[6]] == "bad order_category_ids"
    assert reasons[lines[8]] == "bad city_id"
    parsed = parse_user_actions(raw)
    assert parsed.where(F.col("reject_reason").isNull()).count() == 3


def test_format_action_line_round_trips(spark):
    actions = user_actions(raw_log(spark, LINES))
    assert [r[0] for r in actions.select(format_action_line()).collect()] == LINES


def test_access_log_fields(spark):
    # Made-up log lines for the test, including a doubled space and cut-short lines.
    lines = ["10.0.0.1 - - 01/03/2024:13:05:00 +0000 GET /a?q=1",
             "10.0.0.2 -  - 01/03/2024:14:05:00 +0000 GET /b",
             "10.0.0.3 - - 31/02/2024:10:00:00 +0000 GET /c",
             "10.0.0.4 - - 01/03/2024:09",
             "10.0.0.5 ",
             "10.0.0.6 - - 01/03/2024:07:00:00 +0000 - /d -"]
    raw = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r[0] for r in request_urls(raw).collect()] == ["/a?q=1", "GET", "/c", "/d"]
    assert [r[0] for r in request_hours(raw).collect()] == ["13", "10", "09", "07"]
    parsed = {r["line"]: r for r in parse_access_log(raw).collect()}
    assert parsed[lines[0]]["request_time"] == dt.datetime(2024, 3, 1, 13, 5)
    assert parsed[lines[5]]["method"] == "-" and parsed[lines[5]]["url"] == "/d"
    assert parsed[lines[1]]["reject_reason"] == "bad request time"
    assert parsed[lines[2]]["reject_reason"] == "bad request time"
    assert parsed[lines[3]]["reject_reason"] == "fewer than 7 fields"


def test_employee_json_types(spark):
    # Made-up employee records for the test, some of them deliberately broken.
    texts = ['{"name":"A","salary":12}', '{"salary":12.5,"name":"B"}', '{"name":"C","salary":"12"}',
             '{"name":5,"salary":1e3}', '{"name":"D"', '[1,2]', '{"name":"x\\u00d8","salary":null}',
             '{"name":"E","salary":7,"dept":"sales"}']
    raw = spark.createDataFrame([(t,) for t in texts], "json string")
    assert [tuple(r) for r in employee_records(raw).collect()] == [
        ("A", 12.0), ("B", 12.5), ("C", None), (None, 1000.0), ("xØ", None), ("E", 7.0)]
    assert rejected_employee_json(raw).count() == 2


def test_very_long_id_lists_are_parsed(spark):
    ids = ",".join(str(i) for i in range(100_000))
    line = "2024-01-01_1_s1_2_2024-01-01 00:00:02_null_-1_-1_{}_{}_null_null_1"
    raw = raw_log(spark, [line.format(ids, ids + "," * 50_000), line.format(ids, ids + ",x")])
    assert [r["order_product_ids"].count(",") for r in user_actions(raw).collect()] == [149_999]
    assert [r["reject_reason"] for r in rejected_user_actions(raw).collect()] == ["bad order_product_ids"]
    assert independent_category_counts(user_actions(raw)).count() == 100_000


def test_undeclared_json_becomes_typed_columns(spark, tmp_path):
    """Made-up records, some deliberately broken."""
    texts = ['{"i": 1, "d": 2, "b": true, "s": "1", "m": 1, "n": null, "o": {"x": [1, 2.50]}, "Same": 1}',
             ' {"i": -9223372036854775808, "d": 1e3, "b": null, "m": "x", "same": "a.b`c"} ',
             '{"i": 7, "i": 8, "big": 9223372036854775808, "a.b`c": 1.0, "": false, "half": "\\ud800"}',
             "{}", '{"i": 1', '{"i": 1} x', "[1]", "3", "", '{"i": NaN}', "[" * 100_000, None]
    report = load_undeclared_json(spark.createDataFrame([(t,) for t in texts], "json string"), str(tmp_path))
    assert {r["field"]: (r["type"], r["filled"]) for r in report.collect()} == {
        "i": ("bigint", 3), "d": ("double", 2), "b": ("boolean", 1), "s": ("string", 1), "m": ("string", 2),
        "n": ("string", 0), "o": ("string", 1), "Same": ("bigint", 1), "same": ("string", 1),
        "big": ("double", 1), "a.b`c": ("double", 1), "": ("boolean", 1), "half": ("string", 1)}
    rows = {r["i"]: r.asDict() for r in spark.read.parquet(f"{tmp_path}/records").collect()}
    assert set(rows) == {1, -2 ** 63, 8, None}
    assert rows[1]["o"] == '{"x": [1, 2.5]}' and rows[1]["m"] == "1" and rows[1]["d"] == 2.0
    assert rows[1]["Same"] == 1 and rows[-2 ** 63]["same_2"] == "a.b`c" and rows[8]["_"] is False
    rejected = spark.read.parquet(f"{tmp_path}/rejected")
    assert rejected.count() == 8 and rejected.where("reject_reason = 'not a JSON object'").count() == 2
