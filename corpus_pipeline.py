"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept. Run it on a folder of tables with
``run(spark, folder)``; what each stage returns is written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.components import save
from clicklens.llm.mixing import mix, word_count
from clicklens.llm.near_duplicates import near_duplicates
from clicklens.llm.packing import pack
from clicklens.llm.quality_classifier import classify
from clicklens.llm.quality_rules import judge_quality
from clicklens.session import job_folder
from clicklens.sources.tables import read_table


def _with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` and ``_row_key``, which tells rows apart that have no ``doc_id`` or share one.
    Only rows that are judged alike, as all their judged columns are equal, share a key."""
    judged = F.xxhash64("text", F.isnull("source"), "source", F.isnull("lang"), "lang")
    return docs.withColumn("_row_key", F.struct("doc_id", judged.alias("judged")))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``_row_key`` isn't rejected."""
    out = rejected.select(F.col("_row_key.doc_id").alias("_out_id"), F.col("_row_key.judged").alias("_out")).distinct()
    return (docs.join(out, F.col("_row_key.doc_id").eqNullSafe(F.col("_out_id"))
                      & (F.col("_row_key.judged") == F.col("_out")), "left_anti").drop("_row_key"))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out what the quality classifier rejects."""
    docs = _with_row_key(docs)
    judged = classify(docs, read_table(spark, tables_dir, "labels"), key="_row_key", label_key="doc_id")
    return _without(docs, judged.where("NOT kept"))


def well_worded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out what fails the wording rules or the perplexity band of its language."""
    docs = _with_row_key(docs)
    return _without(docs, judge_quality(docs, key="_row_key").where("NOT kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id.

    Rows are told apart by a number of their own, as ids may be missing or used twice.
    """
    rows = save(docs.withColumn("_row", F.monotonically_increasing_id()),
                job_folder(spark, "distinct-documents"), "rows")
    by_id = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = (rows.select("_row", "doc_id").join(near_duplicates(rows, key="_row"), "_row")
             .groupBy("component_id").agg(F.min(by_id)["_row"].alias("_row")))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their weights; a document may come twice."""
    return mix(docs, word_count("text"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", well_worded_documents),
    ("near duplicates", distinct_documents),
    ("mixing sources", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    folder = job_folder(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = save(stage(spark, docs, tables_dir), folder, f"stage-{number}")
    return docs.withColumn("ids_crc32", F.crc32("ids"))
