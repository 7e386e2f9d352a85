"""Loading the typed inputs the reports share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.sources.actions import user_actions
from clicklens.sources.tables import read_table


def load_actions(spark: SparkSession, tables_dir: str, keep_line: bool = False) -> DataFrame:
    """Typed actions of the valid ``visit_log`` lines, repeats kept."""
    return user_actions(read_table(spark, tables_dir, "visit_log"), keep_line=keep_line)


def load_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city_info").select("city_id", "city_name", "area")


def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_info").select("product_id", "product_name")
