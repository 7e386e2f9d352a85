"""Physical-plan checks: reports stay in the JVM, scan the log once, and limit early."""

from __future__ import annotations

import re

import pytest

from clicklens.plans import areas, categories, sessions, weblog, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


SINGLE_SCAN = [
    categories.top_categories_job,
    categories.category_action_counts_job,
    categories.top_clicked_categories_job,
    categories.top_categories_by_day_job,
    categories.category_city_share_job,
    areas.top_products_by_area_job,
    areas.top_products_with_city_share_job,
    areas.top_keywords_by_area_job,
    sessions.session_page_paths_job,
]


@pytest.mark.parametrize("job", SINGLE_SCAN, ids=[j.__name__ for j in SINGLE_SCAN])
def test_one_scan_of_the_log_and_no_python(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"visit_log\.parquet", plan)) == 1, plan
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_global_top_k_is_take_ordered(spark, data_root):
    plan = plan_of(categories.top_categories_job(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
    plan = plan_of(weblog.top_request_paths_job(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, data_root):
    for job in (categories.top_categories_by_day_job, areas.top_products_by_area_job,
                categories.top_sessions_per_category_job):
        plan = plan_of(job(spark, f"{data_root}/sf0.001"))
        assert "WindowGroupLimit" in plan, job.__name__


def _is_partitioned(line: str) -> bool:
    """Whether every window of a printed ``Window`` node names its partition: the definition then
    starts with a plain expression, not with a sort order or the frame."""
    starts = [part.split(",")[0] for part in line.split("windowspecdefinition(")[1:]]
    return bool(starts) and not any(
        " ASC" in start or " DESC" in start or start.startswith("specifiedwindowframe") for start in starts)


def test_no_unpartitioned_window_over_fact_rows(spark, data_root):
    jobs = (categories.top_categories_job, sessions.page_jump_conversion_job,
            categories.zip_click_and_order_rankings_job, words.zip_channel_lines_by_minute_job)
    for job in jobs:
        lines = plan_of(job(spark, f"{data_root}/sf0.001")).splitlines()
        for i, line in enumerate(lines):
            if "Window [" not in line:
                continue
            partitioned = _is_partitioned(line)
            over_offsets = "__size" in line
            over_top_k = i + 1 < len(lines) and "TakeOrderedAndProject" in lines[i + 1]
            assert partitioned or over_offsets or over_top_k, (job.__name__, line)


def test_catalogue_joins_after_aggregation(spark, data_root):
    plan = plan_of(areas.top_products_by_area_job(spark, f"{data_root}/sf0.001"))
    lines = plan.splitlines()
    first_agg = next(i for i, line in enumerate(lines) if "HashAggregate" in line)
    join_rows = [i for i, line in enumerate(lines) if "Join" in line]
    # Plans print top-down: the catalogue joins appear above the first fact aggregation.
    assert join_rows and min(join_rows) < first_agg
