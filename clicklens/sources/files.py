"""Plain-text and sequence files.

Text is read and written with Spark's text source. Sequence files have no DataFrame
reader or writer, so those two functions go through the RDD API; they are meant for
small key-value outputs such as per-category counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``)."""
    return spark.read.text(path)


def write_lines(df: DataFrame, line: str, path: str) -> str:
    """Write one text line per row, replacing earlier output at ``path``."""
    df.select(F.col(line).cast("string").alias("value")).write.mode("overwrite").text(path)
    return path


def write_report(df: DataFrame, line: str, order: str, path: str) -> str:
    """A small ranked result as one ordered text file (for top-k results only)."""
    (df.select(order, line).coalesce(1).sortWithinPartitions(order)
     .select(F.col(line).alias("value")).write.mode("overwrite").text(path))
    return path


def write_sequence_file(df: DataFrame, key: str, value: str, path: str) -> str:
    """Save (key, value) pairs as a Hadoop sequence file of writables."""
    df.select(key, value).rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(path)
    return path


def read_sequence_file(spark: SparkSession, path: str, schema: str,
                       key_class: str = "org.apache.hadoop.io.LongWritable",
                       value_class: str = "org.apache.hadoop.io.LongWritable") -> DataFrame:
    """Read a sequence file of (key, value) writables into a two-column DataFrame."""
    pairs = spark.sparkContext.sequenceFile(path, key_class, value_class)
    return spark.createDataFrame(pairs, schema)
