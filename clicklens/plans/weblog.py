"""Web-log reports: request paths, hits per hour and per day, busiest URLs, daily peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.ranking import top_k
from clicklens.session import job_folder
from clicklens.sources.access_log import (rejected_requests, request_hours, request_urls,
                                          requests)
from clicklens.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_log")


def hits_by_hour(raw_log: DataFrame) -> DataFrame:
    """Requests per two-character hour of day, over all dates."""
    return request_hours(raw_log).groupBy("hour").agg(F.count(F.lit(1)).alias("hits"))


def top_request_paths(raw_log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested URLs, ties by URL."""
    counts = request_urls(raw_log).groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    return top_k(counts, [F.desc("hits"), F.asc("url")], k).select(
        "url", "hits", F.col("rn").cast("int"))


def hits_by_day_and_hour(raw_log: DataFrame) -> DataFrame:
    """Requests per calendar day and hour of the parsed request time."""
    reqs = requests(raw_log)
    return (reqs.groupBy(F.to_date("request_time").alias("day"),
                         F.hour("request_time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("hits")))


def sum_of_daily_peak_hits(raw_log: DataFrame) -> DataFrame:
    """Sum over days of each day's busiest-hour request count, as a double."""
    per_hour = hits_by_day_and_hour(raw_log)
    peaks = per_hour.groupBy("day").agg(F.max("hits").alias("peak"))
    return peaks.agg(F.coalesce(F.sum("peak").cast("double"), F.lit(0.0)).alias("total"))


def ingest_access_log(raw_log: DataFrame, out_dir: str) -> dict[str, str]:
    """Write parsed requests and the quarantine of malformed lines as Parquet tables."""
    paths = {"requests": f"{out_dir}/requests", "rejected": f"{out_dir}/rejected"}
    requests(raw_log).write.mode("overwrite").parquet(paths["requests"])
    rejected_requests(raw_log).write.mode("overwrite").parquet(paths["rejected"])
    return paths


# Jobs over a dataset folder ------------------------------------------------------------

def request_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_urls(_log(spark, tables_dir))


def hits_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hits_by_hour(_log(spark, tables_dir))


def top_request_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_request_paths(_log(spark, tables_dir))


def hits_by_day_and_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hits_by_day_and_hour(_log(spark, tables_dir))


def sum_of_daily_peak_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sum_of_daily_peak_hits(_log(spark, tables_dir))


def parse_access_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes requests and quarantine into a new job folder; returns the requests table."""
    paths = ingest_access_log(_log(spark, tables_dir), job_folder(spark, "parse_access_log"))
    return spark.read.parquet(paths["requests"])
