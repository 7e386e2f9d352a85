"""Jobs that load the raw action log into typed tables and write it out in other layouts.

Every writing job takes its output folder as an argument and replaces its own earlier
output there (``mode("overwrite")``), so a rerun of the same job is harmless. The
``*_job(spark, tables_dir)`` entries write into a new folder under the shared checkpoint
root (``clicklens.session.job_folder``) and return what they wrote, read back.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklens.operators.indexing import with_index
from clicklens.operators.layout import (layout_by_key_number, layout_by_range,
                                        layout_for_partitioned_write, resize)
from clicklens.plans.common import load_actions
from clicklens.session import job_folder
from clicklens.sources.actions import (ACTION_COLUMNS, ACTION_NAMES, format_action_line,
                                       read_action_table, rejected_user_actions, user_actions)
from clicklens.sources.tables import read_table


@dataclass
class IngestResult:
    """Where an ingest wrote its tables and how many lines went each way."""
    actions_path: str
    rejected_path: str
    valid: int = 0
    invalid: int = 0


def ingest_user_actions(raw: DataFrame, out_dir: str) -> IngestResult:
    """Write valid lines as a typed table and invalid ones, with a reason, as a quarantine.

    The typed table is foldered by date (``read_action_table`` reads it back), so reports
    run over it prune both columns and dates. Valid and invalid counts are observed
    during the two writes, not by extra scans.
    """
    result = IngestResult(f"{out_dir}/actions", f"{out_dir}/rejected")
    good, bad = Observation("valid_actions"), Observation("invalid_actions")
    # Observed after the range repartition: its bound-sampling job also reads the rows
    # below it, and a metric there would count them twice.
    typed = layout_for_partitioned_write(user_actions(raw), "date", "action_time")
    (typed.observe(good, F.count(F.lit(1)).alias("n"))
     .write.mode("overwrite").partitionBy("date").parquet(result.actions_path))
    (rejected_user_actions(raw).select("line", "received_at", "reject_reason")
     .observe(bad, F.count(F.lit(1)).alias("n"))
     .write.mode("overwrite").parquet(result.rejected_path))
    result.valid, result.invalid = good.get["n"], bad.get["n"]
    return result


def dedupe_user_actions(raw: DataFrame) -> DataFrame:
    """One typed action per distinct record, first arrival kept.

    Lines are judged as they arrived. Valid ones are grouped by their 13 fields, so a copy
    with a carriage return or an extra field is no second action. ``min`` is combined
    map-side: a line delivered many times ships one partial row per task.
    """
    return (user_actions(raw).groupBy(*ACTION_NAMES)
            .agg(F.min("received_at").alias("received_at")))


def observed_click_total(raw: DataFrame, path: str) -> dict[str, int]:
    """Write the typed actions; count actions and clicks as side totals of that write."""
    totals = Observation("click_total")
    (user_actions(raw)
     .observe(totals, F.count_if(F.col("click_category_id").isNotNull()).alias("clicks"),
              F.count(F.lit(1)).alias("actions"))
     .write.mode("overwrite").parquet(path))
    return dict(totals.get)


def write_snapshot(df: DataFrame, path: str) -> str:
    """Save typed records as a Parquet snapshot (replacing an earlier one)."""
    df.write.mode("overwrite").parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def export_action_lines(actions: DataFrame, path: str) -> str:
    """Write typed actions as underscore-delimited text lines, replacing earlier output."""
    actions.select(format_action_line().alias("value")).write.mode("overwrite").text(path)
    return path


def write_actions_by_city_hash(actions: DataFrame, path: str, n: int) -> str:
    """Exactly ``n`` files; every action of a city lands in the same file. With fewer than
    ``n`` cities there is one file per city."""
    layout_by_key_number(actions, "city_id", n).write.mode("overwrite").parquet(path)
    return path


def write_actions_by_time_range(actions: DataFrame, path: str, n: int) -> str:
    """About ``n`` files holding disjoint, ordered action-time ranges."""
    layout_by_range(actions, ["action_time"], n).write.mode("overwrite").parquet(path)
    return path


def resize_action_files(actions: DataFrame, path: str, n: int) -> str:
    """Exactly ``n`` files of roughly equal size."""
    resize(actions, n).write.mode("overwrite").parquet(path)
    return path


def write_actions_by_date(actions: DataFrame, path: str, partitions: int | None = None) -> str:
    """Actions stored in one folder per date (``date=yyyy-MM-dd``).

    Rows are range-partitioned on (date, action_time): each task writes few date folders,
    and a busy day is split over several tasks instead of landing in one.
    """
    (layout_for_partitioned_write(actions, "date", "action_time", partitions)
     .write.mode("overwrite").partitionBy("date").parquet(path))
    return path


def read_action_day(spark: SparkSession, path: str, day: str) -> DataFrame:
    """The actions of one date, read from that date's folder only (partition pruning)."""
    return read_action_table(spark, path).where(F.col("date") == F.lit(day))


def sample_actions(actions: DataFrame, seed: int, fraction: float = 0.5,
                   with_replacement: bool = True) -> DataFrame:
    """A seeded random sample; the same seed and input give the same rows, in whatever files
    and partitions the input comes.

    A hash of the seed and the whole row stands for its random number. With replacement it
    says how often the row is taken, by the Poisson distribution that independent draws
    follow; a row that comes twice is taken twice as often.
    """
    chance = F.pmod(F.xxhash64(F.lit(seed), *actions.columns), F.lit(1 << 52)) / float(1 << 52)
    if not with_replacement:
        return actions.where(chance < fraction)
    times, share, below = F.lit(0), math.exp(-fraction), 0.0
    for number in range(1, 40):
        below += share
        times = times + (chance >= below).cast("int")
        share *= fraction / number
    taken = F.explode(F.when(times > 0, F.sequence(F.lit(1), times)))
    return actions.select("*", taken.alias("__time")).drop("__time")


def number_actions(actions_with_line: DataFrame) -> DataFrame:
    """Gap-free 0-based ``idx`` by action time, then arrival, then source line text."""
    numbered = with_index(actions_with_line, ["action_time", "received_at", "line"], "idx")
    return numbered.select("idx", *ACTION_COLUMNS)


def _loaded_days(spark: SparkSession, ledger: str) -> set[str]:
    try:
        return {r["arrival_day"] for r in spark.read.parquet(ledger).collect()}
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def incremental_action_load(raw: DataFrame, target: str, quarantine: str, ledger: str,
                            days_per_batch: int = 1, stop_after: int | None = None) -> list[str]:
    """Load the log by arrival day into tables partitioned by arrival day.

    Pending days (not yet in ``ledger``) are taken in ascending order, ``days_per_batch``
    whole days per Spark job. Each batch replaces only its own days' partitions (dynamic
    partition overwrite) in the target and in the quarantine, then records its days in
    the ledger if the log already has a later day. The latest day may still be filling: it
    is loaded, but stays open and is loaded again by the next run. A rerun or a restart
    skips recorded days and resumes with the next one, so nothing is loaded twice or lost. ``stop_after`` ends the run after that many
    batches (a planned stop). Returns the days loaded by this run.
    """
    spark = raw.sparkSession
    arrival = F.date_format("received_at", "yyyy-MM-dd")
    done = _loaded_days(spark, ledger)
    # One row per arrival day: bounded by the number of days, not by the data.
    found = sorted(r["d"] for r in raw.select(arrival.alias("d")).distinct().collect()
                   if r["d"] is not None)
    days = [day for day in found if day not in done]
    batches = [days[i:i + days_per_batch] for i in range(0, len(days), days_per_batch)]
    loaded: list[str] = []
    for number, batch_days in enumerate(batches):
        if stop_after is not None and number >= stop_after:
            break
        # The range on received_at reaches the Parquet scan (row-group pruning); the
        # exact day test then keeps only this batch's days.
        start = F.to_timestamp(F.lit(batch_days[0]))
        end = F.to_timestamp(F.date_add(F.lit(batch_days[-1]), 1))
        batch = (raw.where((F.col("received_at") >= start) & (F.col("received_at") < end))
                 .where(arrival.isin(batch_days)).withColumn("arrival_day", arrival))
        # Lines are arranged before they are parsed: finding the ranges would parse them again.
        (user_actions(layout_for_partitioned_write(batch, "arrival_day", "received_at"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("arrival_day").parquet(target))
        rejected = rejected_user_actions(batch).select("line", "received_at", "reject_reason",
                                                       "arrival_day")
        (rejected.hint("rebalance")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("arrival_day").parquet(quarantine))
        closed = [(day,) for day in batch_days if day < found[-1]]
        if closed:
            spark.createDataFrame(closed, "arrival_day string").write.mode("append").parquet(ledger)
        loaded.extend(batch_days)
    return loaded


# Jobs over a dataset folder ------------------------------------------------------------

#: One task writes a file, so files hold about this many log lines at most.
LINES_PER_FILE = 1_000_000


def file_count(raw: DataFrame, least: int, lines_per_file: int = LINES_PER_FILE) -> int:
    """Files to write for a log: ``least``, or more where these would get too large."""
    return max(least, math.ceil(raw.count() / lines_per_file))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visit_log")


def ingest_user_actions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = ingest_user_actions(_raw(spark, tables_dir), job_folder(spark, "ingest_user_actions"))
    return read_action_table(spark, result.actions_path)


def dedupe_user_actions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = job_folder(spark, "dedupe_user_actions") + "/actions"
    write_snapshot(dedupe_user_actions(_raw(spark, tables_dir)), path)
    return spark.read.parquet(path)


def observed_click_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = observed_click_total(_raw(spark, tables_dir),
                                  job_folder(spark, "observed_click_total") + "/actions")
    return spark.createDataFrame([(totals["clicks"], totals["actions"])],
                                 "clicks bigint, actions bigint")


def snapshot_user_actions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = write_snapshot(load_actions(spark, tables_dir),
                          job_folder(spark, "snapshot_user_actions") + "/snapshot")
    return read_snapshot(spark, path)


def export_action_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = export_action_lines(load_actions(spark, tables_dir),
                               job_folder(spark, "export_action_lines") + "/lines")
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_actions_by_city_hash_job(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    n = n or file_count(_raw(spark, tables_dir), 4)
    path = write_actions_by_city_hash(load_actions(spark, tables_dir),
                                      job_folder(spark, "actions_by_city_hash"), n)
    return spark.read.parquet(path)


def write_actions_by_time_range_job(spark: SparkSession, tables_dir: str,
                                    n: int | None = None) -> DataFrame:
    n = n or file_count(_raw(spark, tables_dir), 6)
    path = write_actions_by_time_range(load_actions(spark, tables_dir),
                                       job_folder(spark, "actions_by_time_range"), n)
    return spark.read.parquet(path)


def resize_action_files_job(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    n = n or file_count(_raw(spark, tables_dir), 3)
    path = resize_action_files(load_actions(spark, tables_dir),
                               job_folder(spark, "resized_actions"), n)
    return spark.read.parquet(path)


def read_one_day_partition_job(spark: SparkSession, tables_dir: str,
                               day: str = "2024-03-15") -> DataFrame:
    path = write_actions_by_date(load_actions(spark, tables_dir),
                                 job_folder(spark, "actions_by_date"))
    return read_action_day(spark, path, day)


def sample_actions_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return sample_actions(load_actions(spark, tables_dir), seed)


def number_actions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_actions(load_actions(spark, tables_dir, keep_line=True))


def incremental_action_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads a few days, stops, reruns to completion, and returns the target table."""
    folder = job_folder(spark, "incremental_action_load")
    target, quarantine, ledger = f"{folder}/actions", f"{folder}/rejected", f"{folder}/ledger"
    raw = _raw(spark, tables_dir)
    incremental_action_load(raw, target, quarantine, ledger, stop_after=3)
    incremental_action_load(raw, target, quarantine, ledger)
    return spark.read.parquet(target).select(*ACTION_COLUMNS)
