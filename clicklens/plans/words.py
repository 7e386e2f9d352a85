"""Batch reports over the word feed (lines of words sent on channels ``a`` and ``b``).

Words are the tokens of a line split on the single space character, Java style: leading
and inner empty tokens count, trailing ones do not, tabs are ordinary characters and
comparison is exact. Time buckets are aligned to the epoch (``window``), so they do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.text import java_split
from clicklens.operators.indexing import position_within
from clicklens.operators.keyed import combine_by_key, fold_by_key
from clicklens.sources.tables import read_table

MAIN_CHANNEL = "a"
SIDE_CHANNEL = "b"


def words_of(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence of every line."""
    return lines.select(*keep, F.explode(java_split(F.col("line"), " ")).alias("word"))


def bucket_start(ts: str, size: str) -> Column:
    """Start of the epoch-aligned bucket of length ``size`` holding ``ts``."""
    return F.window(ts, size).start


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every word over all lines."""
    return words_of(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def fold_hourly_word_counts(lines: DataFrame, zero: int = 5) -> DataFrame:
    """Occurrences plus ``zero`` for every clock hour of ``sent_at`` holding the word."""
    words = words_of(lines, ("sent_at",)).select(
        "word", bucket_start("sent_at", "1 hour").alias("hour"), F.lit(1).alias("one"))
    return fold_by_key(words, ["word"], "one", zero, "hour")


def combine_hourly_word_counts(lines: DataFrame, first: int = 5) -> DataFrame:
    """Occurrences where each hour's first occurrence of a word counts ``first``."""
    words = words_of(lines, ("sent_at", "offset")).select(
        "word", bucket_start("sent_at", "1 hour").alias("hour"), "offset", F.lit(1).alias("one"))
    return combine_by_key(words, ["word"], "one", "hour", "offset",
                          lambda v: v + F.lit(first - 1)).select(
        "word", F.col("n").cast("bigint"))


def collect_minute_buckets(lines: DataFrame) -> DataFrame:
    """Per minute of ``sent_at``, the offsets of its lines in ascending order."""
    return (lines.groupBy(bucket_start("sent_at", "1 minute").alias("minute"))
            .agg(F.sort_array(F.collect_list("offset")).alias("offsets")))


def zip_channel_lines_by_minute(feed: DataFrame, left: str = MAIN_CHANNEL,
                                right: str = SIDE_CHANNEL) -> DataFrame:
    """Per minute, the i-th line of one channel beside the i-th of the other (0 padding)."""
    rows = feed.where(F.col("channel").isin(left, right)).select(
        "channel", "offset", bucket_start("sent_at", "1 minute").alias("minute"))
    placed = position_within(rows, ["channel", "minute"], ["offset"], "pos")
    a = placed.where(F.col("channel") == left).select("minute", "pos",
                                                      F.col("offset").alias("a_offset"))
    b = placed.where(F.col("channel") == right).select("minute", "pos",
                                                       F.col("offset").alias("b_offset"))
    return (a.join(b, ["minute", "pos"], "full")
            .select("minute", "pos", F.coalesce("a_offset", F.lit(0)).alias("a_offset"),
                    F.coalesce("b_offset", F.lit(0)).alias("b_offset")))


# Jobs over a dataset folder ------------------------------------------------------------

def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_feed")


def _main(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed(spark, tables_dir).where(F.col("channel") == MAIN_CHANNEL)


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(_feed(spark, tables_dir))


def fold_hourly_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fold_hourly_word_counts(_main(spark, tables_dir))


def combine_hourly_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combine_hourly_word_counts(_main(spark, tables_dir))


def collect_minute_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collect_minute_buckets(_main(spark, tables_dir))


def zip_channel_lines_by_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zip_channel_lines_by_minute(_feed(spark, tables_dir))
