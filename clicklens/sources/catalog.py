"""Catalog tables: publishing DataFrames as tables of a database, listing them, SQL over views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_tables(spark: SparkSession, database: str, tables: dict[str, DataFrame],
                   location: str | None = None) -> list[str]:
    """Create ``database`` if absent and save each DataFrame as a table in it (replacing)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for name, df in tables.items():
        df.write.mode("overwrite").saveAsTable(f"{database}.{name}")
    return [f"{database}.{name}" for name in tables]


def catalog_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the tables of ``database`` (``SHOW TABLES``)."""
    return [t.name for t in spark.catalog.listTables(database) if not t.isTemporary]


def table_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """One row per table of ``database`` with its row count."""
    counts = [spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows")
              for name in catalog_tables(spark, database)]
    return reduce(DataFrame.unionByName, counts)


def sql_over(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
