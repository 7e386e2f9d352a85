"""Round trips through files, sequence files, JDBC, the catalog and the cell store."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from clicklens.plans import ingest
from clicklens.plans.ingest import incremental_action_load, number_actions, sample_actions
from clicklens.plans.people import write_people_by_age_parity
from clicklens.sources.actions import user_actions
from clicklens.sources.catalog import publish_tables, sql_over, table_row_counts
from clicklens.sources.cells import read_cell_store, to_cells, upsert_cells, write_cell_store
from clicklens.sources.files import (read_lines, read_sequence_file, write_lines,
                                     write_sequence_file)
from clicklens.sources.tables import read_table

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_text_and_sequence_files(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    df = spark.createDataFrame([(1, 10), (2, 20), (3, 0)], "k long, v long")
    write_sequence_file(df, "k", "v", f"{folder}/seq")
    back = read_sequence_file(spark, f"{folder}/seq", "k long, v long")
    assert sorted(tuple(r) for r in back.collect()) == [(1, 10), (2, 20), (3, 0)]
    lines = spark.createDataFrame([("a b",), ("",), ("c",)], "line string")
    write_lines(lines, "line", f"{folder}/txt")
    write_lines(lines.limit(1), "line", f"{folder}/txt")
    assert [r[0] for r in read_lines(spark, f"{folder}/txt").collect()] == ["a b"]


def test_cells_flatten_and_upsert(spark):
    people = spark.createDataFrame([(7, "Ann", 30), (8, None, 21)], "id long, name string, age int")
    cells = sorted(r["line"] for r in to_cells(people, "id", "info", ["name", "age"]).collect())
    assert cells == ["7:info:age:30", "7:info:name:Ann", "8:info:age:21"]
    folder = tempfile.mkdtemp(prefix="cells-")
    schema = "row_key string, family string, qualifier string, value string, version long"
    base = spark.createDataFrame([("r1", "info", "name", "old", 1), ("r1", "info", "city", "x", 5),
                                  ("r2", "info", "name", "keep", 3)], schema)
    write_cell_store(spark, base, f"{folder}/store", buckets=4)
    batch = spark.createDataFrame([("r1", "info", "name", "new", 2), ("r1", "info", "city", "y", 4),
                                   ("r3", "stats", "clicks", "", 9), ("r3", "stats", "clicks", "b", 9),
                                   ("r3", "stats", "clicks", "a", 9)], schema)
    upsert_cells(spark, f"{folder}/store", batch, buckets=4)
    got = {(r["row_key"], r["qualifier"]): (r["value"], r["version"])
           for r in read_cell_store(spark, f"{folder}/store").collect()}
    assert got == {("r1", "name"): ("new", 2), ("r1", "city"): ("x", 5),
                   ("r2", "name"): ("keep", 3), ("r3", "clicks"): ("b", 9)}
    assert read_cell_store(spark, f"{folder}/store", version=1).count() == 3


def test_an_upsert_that_fails_leaves_the_store_whole(spark):
    folder = tempfile.mkdtemp(prefix="killed-") + "/store"
    puts = spark.range(200).select(F.col("id").cast("string").alias("row_key"), F.lit("f").alias("family"),
                                   F.lit("q").alias("qualifier"), F.lit("old").alias("value"),
                                   F.lit(1).cast("long").alias("version"))
    write_cell_store(spark, puts, folder)
    broken = F.when(F.col("row_key") == "150", F.raise_error(F.lit("lost"))).otherwise(F.lit("new"))
    with pytest.raises(Exception, match="lost"):
        upsert_cells(spark, folder, puts.withColumn("value", broken).withColumn("version", F.lit(2).cast("long")))
    assert [tuple(r) for r in read_cell_store(spark, folder).groupBy("value").count().collect()] == [("old", 200)]
    # Another number of buckets than the store has must not leave a cell twice.
    upsert_cells(spark, folder, puts.where("row_key < '15'").withColumn("version", F.lit(3).cast("long")), buckets=5)
    assert read_cell_store(spark, folder).count() == 200


def test_catalog_and_sql_over(spark):
    folder = tempfile.mkdtemp(prefix="catalog-")
    db = f"db_{uuid.uuid4().hex[:8]}"
    publish_tables(spark, db, {"a": spark.range(3), "b": spark.range(5)}, location=folder)
    got = {r["table_name"]: r["rows"] for r in table_row_counts(spark, db).collect()}
    assert got == {"a": 3, "b": 5}
    out = sql_over(spark, "SELECT count(*) AS n FROM t WHERE id > 1", t=spark.range(4))
    assert out.first()["n"] == 2


def test_incremental_load_resumes_without_duplicates(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.001", "visit_log")
    folder = tempfile.mkdtemp(prefix="incremental-")
    paths = (f"{folder}/t", f"{folder}/q", f"{folder}/l")
    first = incremental_action_load(raw, *paths, stop_after=2)
    assert len(first) == 2
    rest = incremental_action_load(raw, *paths, days_per_batch=3)
    assert not set(first) & set(rest)
    again = incremental_action_load(raw, *paths)
    assert again == [max(first + rest)]  # the latest day may still be filling
    loaded = spark.read.parquet(paths[0]).drop("arrival_day")
    expected = user_actions(raw)
    assert loaded.count() == expected.count()
    assert loaded.exceptAll(expected.select(*loaded.columns)).count() == 0


def test_sample_and_numbering(spark, data_root):
    actions = user_actions(read_table(spark, f"{data_root}/sf0.001", "visit_log"), keep_line=True)
    total = actions.count()
    a = sample_actions(actions.drop("line"), seed=3)
    b = sample_actions(actions.drop("line"), seed=3)
    n = a.count()
    assert abs(n - total / 2) <= max(0.03 * total / 2, 300)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.subtract(actions.drop("line")).count() == 0
    idx = sorted(r["idx"] for r in number_actions(actions).collect())
    assert idx == list(range(total))


def test_age_parity_files(spark):
    folder = tempfile.mkdtemp(prefix="parity-") + "/people"
    people = spark.createDataFrame([(1, "a", 21), (2, "b", 16), (3, "c", None), (4, "d", -3)],
                                   "id long, name string, age int")
    write_people_by_age_parity(people, folder)
    back = spark.read.parquet(folder).withColumn("file", F.input_file_name())
    per_file = {}
    for r in back.collect():
        per_file.setdefault(r["file"].rsplit("/", 1)[-1][:10], set()).add((r["id"], r["bucket"]))
    assert per_file == {"part-00000": {(2, 0), (3, 0)}, "part-00001": {(1, 1), (4, 1)}}


def test_side_totals_are_counted_once(spark, data_root):
    from clicklens.plans.categories import category_action_counts, write_category_report
    from clicklens.plans.ingest import ingest_user_actions
    from clicklens.sources.actions import rejected_user_actions
    raw = read_table(spark, f"{data_root}/odd", "visit_log")
    result = ingest_user_actions(raw, tempfile.mkdtemp(prefix="ingest-"))
    assert (result.valid, result.invalid) == (user_actions(raw).count(),
                                              rejected_user_actions(raw).count())
    _, totals = write_category_report(user_actions(raw), tempfile.mkdtemp(prefix="report-") + "/r")
    sums = category_action_counts(user_actions(raw)).agg(
        F.sum("clicks").alias("clicks"), F.sum("orders").alias("orders"),
        F.sum("pays").alias("pays")).first().asDict()
    assert totals == sums


def test_large_logs_are_written_as_more_files(spark):
    log = spark.range(45)
    assert ingest.file_count(log, 3, lines_per_file=10) == 5
    assert ingest.file_count(log, 3) == 3


def test_an_incremental_load_arranges_lines_before_it_parses_them(spark, data_root, tmp_path, monkeypatch):
    arranged, layout = [], ingest.layout_for_partitioned_write

    def record(df, *args):
        arranged.append(df.columns)
        return layout(df, *args)

    monkeypatch.setattr(ingest, "layout_for_partitioned_write", record)
    raw = spark.read.parquet(f"{data_root}/sf0.001/visit_log.parquet")
    ingest.incremental_action_load(raw, *(f"{tmp_path}/{name}" for name in ("actions", "rejected", "ledger")), stop_after=1)
    assert arranged == [[*raw.columns, "arrival_day"]]
