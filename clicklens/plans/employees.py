"""Employee salary reports: ingest, total, mean, mean per name through a SQL aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.functions.udfs import (mean_by_group_sql, mean_or_nan, register_mean_aggregate,
                                      sum_or_zero)
from clicklens.session import job_folder
from clicklens.sources.employees import employee_records, rejected_employee_json
from clicklens.sources.json_records import load_undeclared_json
from clicklens.sources.tables import read_table


def ingest_employee_json(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write typed records and the quarantine of broken rows as Parquet tables."""
    paths = {"records": f"{out_dir}/records", "rejected": f"{out_dir}/rejected"}
    employee_records(raw).write.mode("overwrite").parquet(paths["records"])
    rejected_employee_json(raw).write.mode("overwrite").parquet(paths["rejected"])
    return paths


def salary_sum_or_zero(records: DataFrame) -> DataFrame:
    return records.agg(sum_or_zero("salary").alias("total"))


def salary_mean_or_nan(records: DataFrame) -> DataFrame:
    return records.agg(mean_or_nan("salary").alias("mean"))


def salary_mean_by_name_sql(spark: SparkSession, records: DataFrame,
                            function: str = "mean_or_nan") -> DataFrame:
    """Mean salary per name (NULL names form one group) via the registered SQL aggregate."""
    register_mean_aggregate(spark, function)
    view = "clicklens_employees"
    records.createOrReplaceTempView(view)
    return spark.sql(mean_by_group_sql(view, "name", "salary", function))


# Jobs over a dataset folder ------------------------------------------------------------

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employee_records(read_table(spark, tables_dir, "employee_json"))


def ingest_employee_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes records and quarantine into a new job folder; returns the records table."""
    paths = ingest_employee_json(read_table(spark, tables_dir, "employee_json"),
                                 job_folder(spark, "ingest_employee_json"))
    return spark.read.parquet(paths["records"])


def salary_sum_or_zero_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_sum_or_zero(_records(spark, tables_dir))


def salary_mean_or_nan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_mean_or_nan(_records(spark, tables_dir))


def salary_mean_by_name_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_mean_by_name_sql(spark, _records(spark, tables_dir))


def load_undeclared_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the records without a declared schema into a new job folder; returns their fields."""
    return load_undeclared_json(read_table(spark, tables_dir, "employee_json"),
                                job_folder(spark, "load_undeclared_json"))
