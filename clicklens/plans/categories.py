"""Category reports over the user-action log.

Two counting rules exist:

* **first kind** (``category_events``): an action is a click if it has a click category,
  else one order per element of its ordered categories, else one pay per element of its
  paid categories. Used by the flagship ranking, its daily form, the report file and
  the per-category session ranking.
* **independent kinds** (``independent_category_events``): clicks, orders and pays of
  the same action are all counted. Used by the clicked-category ranking.

Every report is one scan of the log: the fan-out is a narrow ``explode`` and the counts
are one hash aggregate with map-side partial aggregation, so a hot category or user only
ships one partial row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.remarks import share_remark
from clicklens.functions.text import id_list
from clicklens.operators.indexing import zip_by_position
from clicklens.operators.keyed import aggregate_by_key
from clicklens.operators.ranking import top_k, top_k_per_group
from clicklens.plans.common import load_actions, load_cities
from clicklens.session import ensure_checkpoint_dir, job_folder

KINDS = ("click", "order", "pay")


def rank_order() -> list[Column]:
    """Ranking order of the category reports: clicks, orders, pays descending, then id."""
    return [F.desc("clicks"), F.desc("orders"), F.desc("pays"), F.asc("category_id")]


def category_events(actions: DataFrame, keep: tuple[str, ...] = ("session_id", "action_time")
                    ) -> DataFrame:
    """One row per category event, by the action's first matching kind."""
    click, orders, pays = (F.col("click_category_id"), F.col("order_category_ids"),
                           F.col("pay_category_ids"))
    kind = (F.when(click.isNotNull(), F.lit("click"))
            .when(orders.isNotNull(), F.lit("order"))
            .when(pays.isNotNull(), F.lit("pay")))
    ids = (F.when(click.isNotNull(), F.array(click))
           .when(orders.isNotNull(), id_list(orders))
           .when(pays.isNotNull(), id_list(pays)))
    # An action of no kind has a NULL id list, which explodes into no rows.
    return actions.select(*keep, F.explode(ids).alias("category_id"), kind.alias("kind"))


def independent_category_events(actions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per click category, ordered category and paid category of every action."""
    empty = F.array().cast("array<struct<category_id:bigint,kind:string>>")

    def tagged(ids: Column, kind: str) -> Column:
        return F.coalesce(F.transform(ids, lambda x: F.struct(x.alias("category_id"),
                                                              F.lit(kind).alias("kind"))), empty)

    click = F.when(F.col("click_category_id").isNotNull(), F.array(F.col("click_category_id")))
    events = F.concat(tagged(click, "click"),
                      tagged(id_list(F.col("order_category_ids")), "order"),
                      tagged(id_list(F.col("pay_category_ids")), "pay"))
    return (actions.select(*keep, F.explode(events).alias("e"))
            .select(*keep, "e.category_id", "e.kind"))


def count_kinds(events: DataFrame, keys: list[str]) -> DataFrame:
    """Clicks, orders and pays per key from a table of (key..., kind) events."""
    return events.groupBy(*keys).agg(
        *[F.count_if(F.col("kind") == F.lit(k)).alias(k + "s") for k in KINDS])


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and pays of every category that has any, first-kind rule."""
    return count_kinds(category_events(actions, keep=()), ["category_id"])


def top_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """The flagship ranking: top ``k`` categories by clicks, orders, pays, then id."""
    return top_k(category_action_counts(actions), rank_order(), k)


def top_categories_by_day(actions: DataFrame, k: int = 10) -> DataFrame:
    """``top_categories`` computed separately for every date."""
    counts = count_kinds(category_events(actions, keep=("date",)), ["date", "category_id"])
    return top_k_per_group(counts, ["date"], rank_order(), k).select(
        "date", "category_id", "clicks", "orders", "pays", F.col("rn").cast("int"))


def independent_category_counts(actions: DataFrame) -> DataFrame:
    return count_kinds(independent_category_events(actions), ["category_id"])


def top_clicked_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` categories with at least one click, kinds counted independently."""
    counts = independent_category_counts(actions).where(F.col("clicks") > 0)
    return top_k(counts, rank_order(), k)


def write_category_report(actions: DataFrame, path: str, k: int = 10) -> tuple[str, dict]:
    """Write the ranking as one text file of ``category,clicks,orders,pays`` lines.

    The file replaces earlier output at ``path`` and holds the lines in rank order. The
    grand totals of clicks, orders and pays are tallied as side totals of the same scan
    (an ``Observation``) and returned with the path.
    """
    totals = Observation("category_totals")
    events = category_events(actions, keep=()).observe(
        totals, *[F.count_if(F.col("kind") == F.lit(k_)).alias(k_ + "s") for k_ in KINDS])
    ranked = top_k(count_kinds(events, ["category_id"]), rank_order(), k)
    line = F.concat_ws(",", *[F.col(c).cast("string")
                              for c in ("category_id", "clicks", "orders", "pays")])
    (ranked.select("rn", line.alias("line"))
     .coalesce(1).sortWithinPartitions("rn").select("line")
     .write.mode("overwrite").text(path))
    return path, dict(totals.get)


def read_category_report(spark: SparkSession, path: str) -> DataFrame:
    """The report file as (rn, line), rn following the order of lines in the file."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    # The file is a top-k report of at most k lines in one file, so a single ordered
    # window over it is bounded.
    return (lines.withColumn("__pos", F.monotonically_increasing_id())
            .select(F.row_number().over(Window.orderBy("__pos")).cast("int").alias("rn"), "line"))


def report_category_ids(spark: SparkSession, path: str) -> DataFrame:
    """Category ids read back from a report file written by ``write_category_report``."""
    return (spark.read.text(path)
            .select(F.split(F.col("value"), ",").getItem(0).cast("bigint").alias("category_id")))


def top_sessions_per_category(actions: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """For each listed category, the ``k`` sessions with most clicks on it.

    ``categories`` is a short list (a top-k report), so it is broadcast: its size is
    bounded by k, not by the data.
    """
    clicks = (actions.select(F.col("click_category_id").alias("category_id"), "session_id")
              .join(F.broadcast(categories.select("category_id").distinct()), "category_id",
                    "left_semi")
              .groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("clicks")))
    ranked = top_k_per_group(clicks, ["category_id"], [F.desc("clicks"), F.asc("session_id")], k)
    return ranked.select("category_id", "session_id", "clicks", F.col("rn").cast("int"))


def zip_click_and_order_rankings(actions: DataFrame) -> DataFrame:
    """Position-by-position pairs of the ranking by clicks and the ranking by orders."""
    ensure_checkpoint_dir(actions.sparkSession)
    # The small table of counts is stored: both rankings number it in several steps.
    counts = independent_category_counts(actions).where(
        (F.col("clicks") > 0) & (F.col("orders") > 0)).checkpoint()
    return zip_by_position(counts, counts,
                           [F.desc("clicks"), F.asc("category_id")],
                           [F.desc("orders"), F.asc("category_id")],
                           "category_id", "category_id", pos_col="pos").toDF(
        "pos", "by_clicks", "by_orders")


def area_category_click_grid(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks for every (area, clicked category) pair, 0 where none.

    Clicks are pre-aggregated per (city, category) before the city join. The grid's
    area axis comes from a scalar subquery over the city table (one array of distinct
    areas, bounded by the number of areas), exploded beside every category.
    """
    per_city = (actions.where(F.col("click_category_id").isNotNull())
                .groupBy("city_id", F.col("click_category_id").alias("category_id"))
                .agg(F.count(F.lit(1)).alias("n")))
    per_area = (per_city.join(cities.select("city_id", "area"), "city_id", "left")
                .groupBy("area", "category_id").agg(F.sum("n").alias("clicks")))
    areas = cities.select(F.array_sort(F.collect_set("area"))).scalar()
    known = F.filter(F.collect_list(F.struct("area", "clicks")), lambda x: x["area"].isNotNull())
    return (per_area.groupBy("category_id").agg(F.map_from_entries(known).alias("by_area"))
            .select("category_id", "by_area", F.explode(areas).alias("area"))
            .select("area", "category_id", F.coalesce(F.element_at("by_area", F.col("area")),
                                                      F.lit(0)).cast("bigint").alias("clicks")))


def category_city_share(actions: DataFrame, cities: DataFrame, top: int = 2) -> DataFrame:
    """Per clicked category: clicks and the share of its two biggest city names and the rest."""
    per_city = (actions.where(F.col("click_category_id").isNotNull())
                .groupBy("city_id", F.col("click_category_id").alias("category_id"))
                .agg(F.count(F.lit(1)).alias("n")))
    per_name = (per_city.join(cities.select("city_id", "city_name"), "city_id")
                .groupBy("category_id", "city_name").agg(F.sum("n").alias("n")))
    return share_remark(per_name, ["category_id"], "city_name", top=top,
                        total_col="clicks").select(
        "category_id", F.col("clicks").cast("bigint"), "result")


def category_funnel(actions: DataFrame) -> DataFrame:
    """Per category, clicks, orders and pays counted independently, with the share of
    clicks followed by orders (``order_rate``) and of orders followed by pays
    (``pay_rate``); a rate is NULL when its base is 0."""
    counts = independent_category_counts(actions)
    return counts.select(
        "category_id", "clicks", "orders", "pays",
        F.when(F.col("clicks") > 0, F.col("orders") / F.col("clicks")).alias("order_rate"),
        F.when(F.col("orders") > 0, F.col("pays") / F.col("orders")).alias("pay_rate"))


def daily_click_strings(actions: DataFrame) -> DataFrame:
    """Per clicked category, its clicks per day as ``yyyy-MM-dd:n`` parts joined by ``,``.

    One rule inside a day bucket (count the clicks and label them with the day) and
    another across buckets (concatenate in day order): a keyed aggregate whose string
    grows with the number of days, not with the number of clicks.
    """
    clicks = actions.where(F.col("click_category_id").isNotNull()).select(
        F.col("click_category_id").alias("category_id"), "date")
    inner = F.concat(F.col("date"), F.lit(":"), F.count(F.lit(1)).cast("string"))
    return aggregate_by_key(clicks, ["category_id"], "date", inner, sep=",", out="daily_clicks")


# Jobs over a dataset folder ------------------------------------------------------------

def category_action_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_action_counts(load_actions(spark, tables_dir))


def top_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_categories(load_actions(spark, tables_dir)).select(
        "category_id", "clicks", "orders", "pays", F.col("rn").cast("int"))


def top_categories_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_categories_by_day(load_actions(spark, tables_dir))


def top_clicked_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_clicked_categories(load_actions(spark, tables_dir)).select(
        "category_id", "clicks", "orders", "pays", F.col("rn").cast("int"))


def explode_category_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_events(load_actions(spark, tables_dir))


def top_categories_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the report file into a new job folder and returns its lines read back."""
    path = job_folder(spark, "top_categories_report") + "/report"
    write_category_report(load_actions(spark, tables_dir), path)
    return read_category_report(spark, path)


def top_sessions_per_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the category report, then ranks sessions for the categories read from it."""
    actions = load_actions(spark, tables_dir)
    path = job_folder(spark, "top_sessions_per_category") + "/report"
    write_category_report(actions, path)
    return top_sessions_per_category(actions, report_category_ids(spark, path))


def zip_click_and_order_rankings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zip_click_and_order_rankings(load_actions(spark, tables_dir))


def area_category_click_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_category_click_grid(load_actions(spark, tables_dir), load_cities(spark, tables_dir))


def category_city_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_city_share(load_actions(spark, tables_dir), load_cities(spark, tables_dir))


def daily_click_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_click_strings(load_actions(spark, tables_dir))


def category_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_funnel(load_actions(spark, tables_dir))
