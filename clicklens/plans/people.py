"""Reports over the person table: grouping by initial, a total order, greetings, parity files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.text import first_char
from clicklens.functions.udfs import register_greeting
from clicklens.operators.indexing import with_index
from clicklens.operators.keyed import group_by_expr
from clicklens.operators.layout import layout_by_expr
from clicklens.session import job_folder
from clicklens.sources.tables import read_table


def group_people_by_initial(people: DataFrame) -> DataFrame:
    """Names grouped by their exact first character, sorted in code-point order."""
    named = people.where(F.col("name").isNotNull() & (F.col("name") != F.lit("")))
    return group_by_expr(named, first_char("name"), "name", key_name="initial", out="names")


def sort_people_by_name_age(people: DataFrame) -> DataFrame:
    """Everyone ordered by name, then age, then id (NULLs last), with a 0-based ``pos``."""
    order = [F.asc_nulls_last("name"), F.asc_nulls_last("age"), F.asc("id")]
    return with_index(people.select("id", "name", "age"), order, "pos").select(
        "pos", "id", "name", "age")


def greet_people(spark: SparkSession, people: DataFrame, function: str = "greet") -> DataFrame:
    """``hello:<name>`` for every person, through a function registered for SQL text."""
    register_greeting(spark, function)
    view = "clicklens_people"
    people.createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, {function}(name) AS greeting FROM {view}")


def age_parity(people: DataFrame) -> DataFrame:
    """People with ``bucket`` = age mod 2, a NULL age counting as 0."""
    return people.select("id", "name", "age",
                         F.pmod(F.coalesce(F.col("age"), F.lit(0)), F.lit(2)).cast("int")
                         .alias("bucket"))


def write_people_by_age_parity(people: DataFrame, path: str) -> str:
    """Write two files; file k (``part-0000k``) holds exactly the rows of bucket k."""
    layout_by_expr(age_parity(people), F.col("bucket"), 2).write.mode("overwrite").parquet(path)
    return path


# Jobs over a dataset folder ------------------------------------------------------------

def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "person")


def group_people_by_initial_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_people_by_initial(_people(spark, tables_dir))


def sort_people_by_name_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_people_by_name_age(_people(spark, tables_dir))


def greet_people_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return greet_people(spark, _people(spark, tables_dir))


def write_people_by_age_parity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the two parity files into a new job folder and returns them read back."""
    path = write_people_by_age_parity(_people(spark, tables_dir),
                                      job_folder(spark, "people_by_age_parity"))
    return spark.read.parquet(path).select("id", "name", "age", "bucket")
