"""Product, user, keyword and hour-of-day reports over the user-action log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.text import id_list
from clicklens.operators.ranking import top_k_per_group
from clicklens.plans.common import load_actions
from clicklens.sources.tables import read_table


def products_touched(actions: DataFrame) -> DataFrame:
    """Every product reference: the clicked product and each ordered and paid product."""
    empty = F.array().cast("array<struct<product_id:bigint,source:string>>")

    def tagged(ids: Column, source: str) -> Column:
        return F.coalesce(F.transform(ids, lambda x: F.struct(x.alias("product_id"),
                                                              F.lit(source).alias("source"))),
                          empty)

    click = F.when(F.col("click_product_id").isNotNull(), F.array(F.col("click_product_id")))
    refs = F.concat(tagged(click, "click"), tagged(id_list(F.col("order_product_ids")), "order"),
                    tagged(id_list(F.col("pay_product_ids")), "pay"))
    return (actions.select("session_id", F.explode(refs).alias("r"))
            .select("session_id", "r.product_id", "r.source"))


def products_clicked_never_ordered(actions: DataFrame) -> DataFrame:
    """One row per click on a product that appears in no order list (anti join)."""
    ordered = (actions.where(F.col("order_product_ids").isNotNull())
               .select(F.explode(id_list(F.col("order_product_ids"))).alias("product_id"))
               .distinct())
    clicks = actions.where(F.col("click_product_id").isNotNull()).select(
        F.col("click_product_id").alias("product_id"))
    return clicks.join(ordered, "product_id", "left_anti")


def city_count_map_per_product(actions: DataFrame) -> DataFrame:
    """For each clicked product, a map from city id to its number of clicks there."""
    counts = (actions.where(F.col("click_product_id").isNotNull())
              .groupBy(F.col("click_product_id").alias("product_id"), "city_id")
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("city_id", "n"))).alias("city_counts"))


def users_clicked_and_paid(actions: DataFrame) -> DataFrame:
    """Users with at least one click and at least one payment."""
    return (actions.groupBy("user_id")
            .agg(F.max(F.col("click_category_id").isNotNull()).alias("__clicked"),
                 F.max(F.col("pay_category_ids").isNotNull()).alias("__paid"))
            .where(F.col("__clicked") & F.col("__paid"))
            .select("user_id"))


def keyword_frequency(actions: DataFrame) -> DataFrame:
    """Number of actions per search keyword, exactly as written."""
    return (actions.where(F.col("search_keyword").isNotNull())
            .groupBy("search_keyword").agg(F.count(F.lit(1)).alias("n")))


def hourly_action_kinds(actions: DataFrame) -> DataFrame:
    """Searches, clicks, orders and pays per hour of day of the action time."""
    return (actions.groupBy(F.hour("action_time").cast("int").alias("hour"))
            .agg(F.count_if(F.col("search_keyword").isNotNull()).alias("searches"),
                 F.count_if(F.col("click_category_id").isNotNull()).alias("clicks"),
                 F.count_if(F.col("order_category_ids").isNotNull()).alias("orders"),
                 F.count_if(F.col("pay_category_ids").isNotNull()).alias("pays")))


def top_products_by_shop_type(actions: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Per shop type (NULL is a type of its own), the ``k`` most clicked known products.

    Ties are broken by product id. Clicks are counted per product before the catalogue
    join, so the join sees one row per product.
    """
    clicks = (actions.where(F.col("click_product_id").isNotNull())
              .groupBy(F.col("click_product_id").alias("product_id"))
              .agg(F.count(F.lit(1)).alias("clicks")))
    typed = clicks.join(products.select("product_id", "product_name", "shop_type"), "product_id")
    return top_k_per_group(typed, ["shop_type"], [F.desc("clicks"), F.asc("product_id")], k
                           ).select("shop_type", "product_id", "product_name", "clicks",
                                    F.col("rn").cast("int"))


def busiest_user_share(actions: DataFrame) -> DataFrame:
    """Per date, the user with most actions (ties by user id) and their share of the day.

    A crawler shows up as a user holding a large share day after day.
    """
    # Both uses of the counts share one exchange, so the log is read once.
    per_user = actions.groupBy("date", "user_id").agg(F.count(F.lit(1)).alias("actions"))
    ranked = top_k_per_group(per_user, ["date"], [F.desc("actions"), F.asc("user_id")], 1)
    totals = per_user.groupBy("date").agg(F.sum("actions").alias("total"))
    return (ranked.join(totals, "date")
            .select("date", "user_id", "actions", "total",
                    (F.col("actions") / F.col("total")).alias("share")))


def session_length_distribution(actions: DataFrame) -> DataFrame:
    """Number of sessions per number of actions in the session."""
    lengths = actions.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_actions"))
    return lengths.groupBy("n_actions").agg(F.count(F.lit(1)).alias("sessions"))


def late_arrival_report(actions: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC arrival day: actions received, those received more than ``late_seconds``
    after their action time, and the largest delay in whole hours.

    Both times are read as UTC instants without going through the session time zone:
    ``received_at`` by its epoch seconds, ``action_time`` (a UTC wall time) by its
    distance from the epoch.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    received = F.unix_seconds("received_at")
    delay = received - F.timestamp_diff("SECOND", epoch, F.col("action_time"))
    day = F.date_from_unix_date(F.floor(received / 86400).cast("int"))
    return (actions.select(day.alias("arrival_day"), delay.alias("__delay"))
            .groupBy("arrival_day")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("__delay") > late_seconds).alias("late_lines"),
                 F.floor(F.max("__delay") / 3600).cast("bigint").alias("max_delay_hours")))


# Jobs over a dataset folder ------------------------------------------------------------

def products_touched_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_touched(load_actions(spark, tables_dir))


def products_clicked_never_ordered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_clicked_never_ordered(load_actions(spark, tables_dir))


def city_count_map_per_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_count_map_per_product(load_actions(spark, tables_dir))


def users_clicked_and_paid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users_clicked_and_paid(load_actions(spark, tables_dir))


def keyword_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyword_frequency(load_actions(spark, tables_dir))


def hourly_action_kinds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_action_kinds(load_actions(spark, tables_dir))


def top_products_by_shop_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_by_shop_type(load_actions(spark, tables_dir),
                                     read_table(spark, tables_dir, "product_info"))


def busiest_user_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_user_share(load_actions(spark, tables_dir))


def session_length_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_length_distribution(load_actions(spark, tables_dir))


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_report(load_actions(spark, tables_dir))
