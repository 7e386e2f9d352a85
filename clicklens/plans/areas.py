"""Reports that join actions to the city and product catalogues.

Plan shape: the fact table is aggregated first (per city and product, per city and
keyword...) and only the aggregated rows meet the catalogues. That keeps the joins small
at any scale. The catalogues are not hinted: Catalyst broadcasts them when their
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
shuffled join otherwise, and adaptive execution re-plans with the actual sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.remarks import remark_of_counts, share_remark
from clicklens.functions.udfs import register_aggregate
from clicklens.operators.ranking import top_k_with_ties
from clicklens.plans.common import load_actions, load_cities, load_products
from clicklens.sources.actions import ACTION_COLUMNS


def enrich_clicks(actions: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """Every click on a known product in a known city, with product and city details."""
    clicks = actions.where(F.col("click_product_id").isNotNull()).select(
        "city_id", "click_product_id")
    return (clicks
            .join(products.select(F.col("product_id").alias("click_product_id"), "product_name"),
                  "click_product_id")
            .join(cities, "city_id")
            .select("city_id", "city_name", "area", "product_name", "click_product_id"))


def actions_with_city(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Every action with its city's name and area; unknown cities keep NULLs."""
    return actions.join(cities, "city_id", "left").select(
        *ACTION_COLUMNS, "city_name", "area")


def _product_city_clicks(actions: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks per (area, product, city name) for known products and cities."""
    per_city = (actions.where(F.col("click_product_id").isNotNull())
                .groupBy("city_id", F.col("click_product_id").alias("product_id"))
                .agg(F.count(F.lit(1)).alias("n")))
    # Partitioning by (area, product) serves this aggregation and every later step keyed
    # by (area, product) without another exchange. The rows are already one per (city,
    # product), so even the busiest product brings at most one row per city.
    return (per_city.join(products.select("product_id"), "product_id", "left_semi")
            .join(cities, "city_id")
            .repartition("area", "product_id")
            .groupBy("area", "product_id", "city_name").agg(F.sum("n").alias("n")))


def top_products_by_area(actions: DataFrame, products: DataFrame, cities: DataFrame,
                         k: int = 3) -> DataFrame:
    """Per area, the products with ``rank() <= k`` by clicks (ties kept, gaps follow)."""
    per_product = (_product_city_clicks(actions, products, cities)
                   .groupBy("area", "product_id").agg(F.sum("n").alias("clickcount")))
    ranked = top_k_with_ties(per_product, ["area"], [F.desc("clickcount")], k)
    return (ranked.join(products, "product_id")
            .select("area", "product_id", "product_name",
                    F.col("clickcount").cast("bigint"), F.col("rank").cast("int")))


def top_products_with_city_share(actions: DataFrame, products: DataFrame, cities: DataFrame,
                                 k: int = 3, sep: str = " ") -> DataFrame:
    """``top_products_by_area`` plus the share remark of the two biggest city names."""
    per_name = _product_city_clicks(actions, products, cities)
    remarks = share_remark(per_name, ["area", "product_id"], "city_name", sep=sep,
                           total_col="clickcount")
    ranked = top_k_with_ties(remarks, ["area"], [F.desc("clickcount")], k)
    return (ranked.join(products, "product_id")
            .select("area", "product_id", "product_name", F.col("clickcount").cast("bigint"),
                    F.col("rank").cast("int"), "result"))


def top_keywords_by_area(actions: DataFrame, cities: DataFrame, k: int = 3) -> DataFrame:
    """Per area, the search keywords with ``rank() <= k`` by number of searches."""
    per_city = (actions.where(F.col("search_keyword").isNotNull())
                .groupBy("city_id", "search_keyword").agg(F.count(F.lit(1)).alias("n")))
    per_area = (per_city.join(cities.select("city_id", "area"), "city_id")
                .groupBy("area", "search_keyword").agg(F.sum("n").cast("bigint").alias("n")))
    return top_k_with_ties(per_area, ["area"], [F.desc("n")], k).select(
        "area", "search_keyword", "n", F.col("rank").cast("int"))


def daily_active_users_by_area(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct users per date and area (actions in known cities only)."""
    active = actions.select("date", "city_id", "user_id").distinct()
    return (active.join(cities.select("city_id", "area"), "city_id")
            .groupBy("date", "area").agg(F.count_distinct("user_id").alias("users")))


def keyword_cities(actions: DataFrame, cities: DataFrame, function: str = "city_remark"
                   ) -> DataFrame:
    """Searches per keyword and the cities they come from, through an aggregate registered
    for SQL text."""
    spark = actions.sparkSession
    register_aggregate(spark, function, remark_of_counts, "string")
    searches = actions.where(F.col("search_keyword").isNotNull()).join(cities, "city_id")
    return spark.sql(f"""
        SELECT search_keyword, sum(n) AS searches,
               {function}(collect_list(struct(city_name, n))) AS result
        FROM (SELECT search_keyword, city_name, count(*) AS n FROM {{searches}}
              GROUP BY search_keyword, city_name)
        GROUP BY search_keyword""", searches=searches)


# Jobs over a dataset folder ------------------------------------------------------------

def enrich_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_clicks(load_actions(spark, tables_dir), load_products(spark, tables_dir),
                         load_cities(spark, tables_dir))


def actions_with_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actions_with_city(load_actions(spark, tables_dir), load_cities(spark, tables_dir))


def top_products_by_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_by_area(load_actions(spark, tables_dir), load_products(spark, tables_dir),
                                load_cities(spark, tables_dir))


def top_products_with_city_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_with_city_share(load_actions(spark, tables_dir),
                                        load_products(spark, tables_dir),
                                        load_cities(spark, tables_dir))


def top_products_with_city_share_compact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_with_city_share(load_actions(spark, tables_dir),
                                        load_products(spark, tables_dir),
                                        load_cities(spark, tables_dir), sep="")


def top_keywords_by_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_keywords_by_area(load_actions(spark, tables_dir), load_cities(spark, tables_dir))


def daily_active_users_by_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_active_users_by_area(load_actions(spark, tables_dir),
                                      load_cities(spark, tables_dir))


def keyword_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyword_cities(load_actions(spark, tables_dir), load_cities(spark, tables_dir))
