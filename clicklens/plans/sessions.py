"""Per-session reports: page paths, click and order lists, list statistics, page jumps.

Per-session lists are built with ``collect_list`` inside a hash aggregate, which merges
partial lists map-side, then sorted once per session. Page-to-page jumps do not use a
window partitioned by session: a crawler session can hold a large share of all rows, so
sessions are cut by the hour and only the first action of each hour is passed on to the hour
before (``operators.indexing.with_next``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.text import id_list
from clicklens.operators.indexing import with_next
from clicklens.plans.common import load_actions


def session_page_paths(actions: DataFrame) -> DataFrame:
    """Per session: page ids in (action_time, page_id) order and the number of actions."""
    steps = F.array_sort(F.collect_list(F.struct("action_time", "page_id")))
    return (actions.groupBy("session_id")
            .agg(steps.alias("__steps"), F.count(F.lit(1)).alias("n_actions"))
            .select("session_id", F.transform("__steps", lambda s: s["page_id"]).alias("pages"),
                    "n_actions"))


def session_click_order_lists(actions: DataFrame) -> DataFrame:
    """Per session with a click or an order: sorted clicked and ordered product ids."""
    ordered_ids = F.coalesce(id_list(F.col("order_product_ids")), F.array().cast("array<bigint>"))
    return (actions.where(F.col("click_product_id").isNotNull()
                          | F.col("order_product_ids").isNotNull())
            .groupBy("session_id")
            .agg(F.sort_array(F.collect_list("click_product_id")).alias("clicked"),
                 F.sort_array(F.flatten(F.collect_list(ordered_ids))).alias("ordered")))


def session_page_stats(actions: DataFrame) -> DataFrame:
    """List statistics of each session's page ids: size, maximum, page 1 seen, lowest three."""
    pages = (actions.groupBy("session_id")
             .agg(F.sort_array(F.collect_list("page_id")).alias("__pages")))
    return pages.select(
        "session_id",
        F.size("__pages").cast("int").alias("n_pages"),
        F.array_max("__pages").alias("max_page"),
        F.array_contains("__pages", F.lit(1)).alias("saw_page_1"),
        F.slice("__pages", 1, 3).alias("lowest3"),
        F.array_join(F.transform("__pages", lambda p: p.cast("string")), ",").alias("pages_text"))


def page_jump_conversion(actions: DataFrame) -> DataFrame:
    """Single-step conversion from each page to the next page visited in the same session.

    Actions of a session are ordered by action_time, then page_id, then arrival time.
    ``jumps`` counts consecutive (from_page, to_page) pairs, ``visits`` all actions on
    from_page, and ``rate = jumps / visits``.
    """
    steps = with_next(actions.select("session_id", "action_time", "page_id", "received_at"), ["session_id"],
                      F.date_trunc("hour", "action_time"), ["action_time", "page_id", "received_at"],
                      {"to_page": "page_id"})
    # Last actions of a session have no next page; they are visits but no jumps.
    counted = (steps.groupBy(F.col("page_id").alias("from_page"), "to_page")
               .agg(F.count(F.lit(1)).alias("jumps"))
               .withColumn("visits", F.sum("jumps").over(Window.partitionBy("from_page"))))
    return (counted.where(F.col("to_page").isNotNull())
            .select("from_page", "to_page", "jumps", "visits",
                    (F.col("jumps") / F.col("visits")).alias("rate")))


def session_duration_distribution(actions: DataFrame) -> DataFrame:
    """Number of sessions per whole minutes between a session's first and last action."""
    spans = actions.groupBy("session_id").agg(F.min("action_time").alias("__first"),
                                              F.max("action_time").alias("__last"))
    minutes = F.floor(F.timestamp_diff("SECOND", F.col("__first"), F.col("__last")) / 60)
    return (spans.groupBy(minutes.cast("bigint").alias("minutes"))
            .agg(F.count(F.lit(1)).alias("sessions")))


# Jobs over a dataset folder ------------------------------------------------------------

def session_page_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_page_paths(load_actions(spark, tables_dir))


def session_click_order_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_click_order_lists(load_actions(spark, tables_dir))


def session_page_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_page_stats(load_actions(spark, tables_dir))


def page_jump_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_jump_conversion(load_actions(spark, tables_dir))


def session_duration_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_duration_distribution(load_actions(spark, tables_dir))
