"""Reports that follow users, searches and addresses over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.text import id_list
from clicklens.plans.common import load_actions, load_products
from clicklens.session import job_folder
from clicklens.sources.access_log import requests
from clicklens.sources.actions import ACTION_NAMES
from clicklens.sources.tables import read_table


def _most_frequent(rows: DataFrame, key: str, names: dict[str, str]) -> DataFrame:
    """Per ``key`` the most frequent value of each column in ``names``, under the name given
    there; the smallest of equally frequent ones.

    All columns are counted in one pass over the rows. NULLs are left out only afterwards: a
    filter of its own for each column would have the rows read and prepared once per column.
    """
    counts = (rows.groupingSets([[key, value] for value in names], key, *names)
              .agg(F.count("*").alias("n")))

    def most(value: str, name: str) -> Column:
        rank = F.struct((-F.col("n")).alias("rank"), value)
        return F.min_by(value, F.when(F.col(value).isNotNull(), rank)).alias(name)

    return counts.groupBy(key).agg(*[most(value, name) for value, name in names.items()])


def user_profiles(actions: DataFrame) -> DataFrame:
    """One row per user: when seen, how active, favourite category and main city.

    Repeated deliveries of an action count once.
    """
    once = actions.dropDuplicates(ACTION_NAMES)

    activity = once.groupBy("user_id").agg(
        F.min("action_time").alias("first_seen"), F.max("action_time").alias("last_seen"),
        F.count_distinct("date").alias("active_days"), F.count_distinct("session_id").alias("sessions"),
        F.count("search_keyword").alias("searches"), F.count("click_category_id").alias("clicks"),
        F.count("order_category_ids").alias("orders"), F.count("pay_category_ids").alias("pays"))
    favourites = _most_frequent(once, "user_id", {"click_category_id": "top_category_id",
                                                  "city_id": "main_city_id"})
    return activity.join(favourites, "user_id", "left")


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many are active again on each later day."""
    days = actions.select("user_id", "date").distinct()
    first = days.groupBy("user_id").agg(F.min("date").alias("first_date"))
    active = (days.join(first, "user_id")
              .groupBy("first_date", F.datediff("date", "first_date").alias("day_number"))
              .agg(F.count("*").alias("active_users")))
    cohorts = active.where("day_number = 0").select("first_date",
                                                    F.col("active_users").alias("cohort_users"))
    return active.join(cohorts, "first_date").select(
        "first_date", "day_number", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def repeat_buyers(actions: DataFrame) -> DataFrame:
    """Users who paid on two or more dates, with the first, the last and their number."""
    days = actions.where(F.col("pay_category_ids").isNotNull()).select("user_id", "date").distinct()
    return (days.groupBy("user_id").agg(
        F.min("date").alias("first_pay_date"), F.max("date").alias("last_pay_date"),
        F.count("*").alias("pay_days")).where("pay_days > 1"))


def keyword_to_click_conversion(actions: DataFrame) -> DataFrame:
    """Per search keyword, the share of its sessions that click a product later on."""
    searches = (actions.where(F.col("search_keyword").isNotNull())
                .groupBy("session_id", "search_keyword").agg(F.min("action_time").alias("searched")))
    clicks = (actions.where(F.col("click_product_id").isNotNull())
              .groupBy("session_id").agg(F.max("action_time").alias("clicked")))
    return (searches.join(clicks, "session_id", "left").groupBy("search_keyword")
            .agg(F.count("*").alias("sessions"),
                 F.count_if(F.col("clicked") > F.col("searched")).alias("converted"))
            .withColumn("rate", F.col("converted") / F.col("sessions")))


def unpaid_order_items(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Products that a user ordered and has not paid for since."""
    def items(column: str, ordered: bool) -> DataFrame:
        time = F.col("action_time")
        return (actions.where(F.col(column).isNotNull())
                .select("user_id", F.explode(id_list(column)).alias("product_id"),
                        (time if ordered else F.lit(None).cast("timestamp_ntz")).alias("ordered"),
                        (F.lit(None).cast("timestamp_ntz") if ordered else time).alias("paid")))

    latest = (items("order_product_ids", True).unionByName(items("pay_product_ids", False))
              .groupBy("user_id", "product_id")
              .agg(F.max("ordered").alias("last_ordered_at"), F.max("paid").alias("last_paid_at")))
    open_items = latest.where("last_ordered_at IS NOT NULL AND "
                              "(last_paid_at IS NULL OR last_paid_at < last_ordered_at)")
    return open_items.join(products, "product_id", "left").select(
        "user_id", "product_id", "product_name", "last_ordered_at", "last_paid_at")


def web_log_visits(log: DataFrame, minutes: int = 30) -> DataFrame:
    """Requests of one address, grouped into visits that end after ``minutes`` of silence.

    A pause of exactly ``minutes`` continues the visit. Requests are grouped hour by hour
    first, so that no task sorts all requests of a busy address; the parts of a visit are then
    put together.
    """
    time = F.col("request_time")
    visit = F.session_window("request_time", f"{minutes} minutes")
    at_end = F.struct((-F.unix_seconds(time.cast("timestamp"))).alias("before_end"), "url")
    parts = (log.groupBy("ip", F.date_trunc("hour", "request_time").alias("hour"), visit.alias("visit"))
             .agg(F.min(time).alias("start"), F.max(time).alias("end"), F.count("*").alias("hits"),
                  F.min(F.struct("request_time", "url")).alias("entry"), F.min(at_end).alias("exit")))
    by_time = Window.partitionBy("ip").orderBy("start")
    pause = F.col("start") > F.lag("end").over(by_time) + F.make_dt_interval(mins=F.lit(minutes))
    return (parts.withColumn("new", F.coalesce(pause, F.lit(True)).cast("int"))
            .withColumn("number", F.sum("new").over(by_time)).groupBy("ip", "number")
            .agg(F.min("start").alias("visit_start"), F.max("end").alias("visit_end"),
                 F.sum("hits").alias("hits"), F.min("entry").alias("entry"), F.min("exit").alias("exit"))
            .select("ip", "visit_start", "visit_end", "hits", F.col("entry.url").alias("entry_url"),
                    F.col("exit.url").alias("exit_url")))


# Jobs over a dataset folder ------------------------------------------------------------

def user_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the profiles as a table and return it."""
    path = job_folder(spark, "user_profiles") + "/profiles"
    user_profiles(load_actions(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def user_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_retention(load_actions(spark, tables_dir))


def repeat_buyers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_buyers(load_actions(spark, tables_dir))


def keyword_to_click_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyword_to_click_conversion(load_actions(spark, tables_dir))


def unpaid_order_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpaid_order_items(load_actions(spark, tables_dir), load_products(spark, tables_dir))


def web_log_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_log_visits(requests(read_table(spark, tables_dir, "access_log")))
