"""Structured Streaming over the user-action log arriving as Parquet files (line, received_at).

* ``run_category_counts`` - running click, order and pay totals per category, counted by
  the first-kind rule, with the state (one row per category) in the checkpoint. Invalid
  lines go to a quarantine file sink in the same micro-batch.
* ``run_hourly_category_clicks`` - clicks per category per clock hour of action time.
  Lines that arrive days late still count in their hour, so the hour state is kept in
  the checkpoint without a watermark; ``watermark`` bounds it when a lateness limit is
  acceptable (later lines are then dropped).
* ``run_clean_actions`` - the log as a clean table: typed, each action once however often and
  late it is delivered, with the names of its product and city. It keeps no state: deliveries
  are merged where they are stored.

The first two write state updates through the idempotent batch sink (``streaming.sinks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.plans.categories import category_events, count_kinds
from clicklens.sources.actions import ACTION_COLUMNS, ACTION_NAMES, rejected_user_actions, user_actions
from clicklens.streaming.sinks import BatchSink, latest_totals, read_sink, take_latest
from clicklens.streaming.sources import stream_files

LOG_SCHEMA = "line string, received_at timestamp"
AVAILABLE_NOW = {"availableNow": True}
#: Keys and totals of the stored results.
CATEGORY_TOTALS = ["category_id"], ["clicks", "orders", "pays"]
HOURLY_CLICKS = ["window_start", "category_id"], ["clicks"]


def log_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
               ) -> DataFrame:
    """The raw action log as a stream of rows from the Parquet files arriving in ``landing``."""
    return stream_files(spark, landing, LOG_SCHEMA, max_files_per_trigger=max_files_per_trigger)


def run_category_counts(log: DataFrame, sink: str, quarantine: str, checkpoint: str,
                        trigger: dict = AVAILABLE_NOW) -> tuple[StreamingQuery, StreamingQuery]:
    """Running per-category totals (state in the checkpoint); invalid lines quarantined.

    Both are queries of their own, with their own progress: the counts and the quarantine.
    """
    totals = count_kinds(category_events(user_actions(log), keep=()), ["category_id"])
    rejected = rejected_user_actions(log)
    counting = (totals.writeStream.outputMode("update")
                .foreachBatch(BatchSink(sink, merge=take_latest(*CATEGORY_TOTALS)))
                .option("checkpointLocation", f"{checkpoint}/counts")
                .queryName("category_counts").trigger(**trigger).start())
    setting_apart = (rejected.writeStream.format("parquet").option("path", quarantine)
     .option("checkpointLocation", f"{checkpoint}/quarantine")
     .queryName("category_counts_quarantine").trigger(**trigger).start())
    return counting, setting_apart


def category_count_results(spark: SparkSession, sink: str) -> DataFrame:
    return latest_totals(spark, sink, *CATEGORY_TOTALS)


def run_hourly_category_clicks(log: DataFrame, sink: str, checkpoint: str,
                               watermark: str | None = None,
                               trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Clicks per (clock hour of action_time, category), state in the checkpoint."""
    clicks = user_actions(log).where(F.col("click_category_id").isNotNull())
    if watermark:  # needs a time with a zone, here the session's
        clicks = (clicks.withColumn("action_time", F.col("action_time").cast("timestamp"))
                  .withWatermark("action_time", watermark))
    counts = (clicks.groupBy(F.window("action_time", "1 hour").alias("w"),
                             F.col("click_category_id").alias("category_id"))
              .agg(F.count(F.lit(1)).alias("clicks"))
              .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "category_id", "clicks"))
    return (counts.writeStream.outputMode("update")
            .foreachBatch(BatchSink(sink, merge=take_latest(*HOURLY_CLICKS)))
            .option("checkpointLocation", checkpoint)
            .queryName("hourly_category_clicks").trigger(**trigger).start())


def hourly_category_click_results(spark: SparkSession, sink: str) -> DataFrame:
    return latest_totals(spark, sink, *HOURLY_CLICKS)


def first_deliveries(actions: DataFrame) -> DataFrame:
    """Each distinct action once, with the earliest arrival of its deliveries.

    The date is one of the keys, so a reader's filter on it reaches the stored files.
    """
    return actions.groupBy(*ACTION_NAMES).agg(F.min("received_at").alias("received_at"))


def run_clean_actions(log: DataFrame, sink: str, quarantine: str, checkpoint: str,
                      trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Keep the clean action table at ``sink`` up to date; invalid lines go to ``quarantine``
    with the reason."""
    actions = BatchSink(sink, lambda batch: first_deliveries(user_actions(batch)), first_deliveries)
    rejected = BatchSink(quarantine, rejected_user_actions)

    def write(batch: DataFrame, batch_id: int) -> None:
        actions(batch, batch_id)
        rejected(batch, batch_id)

    return (log.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .queryName("clean_actions").trigger(**trigger).start())


def clean_actions(spark: SparkSession, sink: str, products: DataFrame, cities: DataFrame) -> DataFrame:
    """The clean table as it is now, with ``product_name``, ``city_name`` and ``area``; NULL where
    the catalogues lack the id.

    Names are looked up here, so that a change in a catalogue shows at once.
    """
    names = products.select(F.col("product_id").alias("click_product_id"), "product_name")
    return (first_deliveries(read_sink(spark, sink))
            .join(names, "click_product_id", "left").join(cities, "city_id", "left")
            .select(*ACTION_COLUMNS, "product_name", "city_name", "area"))
