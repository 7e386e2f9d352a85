"""The user-action log: raw underscore-delimited lines to typed action records.

A raw line holds 13 fields joined by ``_``::

    date _ user_id _ session_id _ page_id _ action_time _ search_keyword _
    click_category_id _ click_product_id _ order_category_ids _ order_product_ids _
    pay_category_ids _ pay_product_ids _ city_id

A line is valid when, after one trailing carriage return is removed, it has at least 13
fields (extra ones are ignored), fields 1, 3, 6, 7 and 12 are integers, field 0 is a
``yyyy-MM-dd`` date, field 4 a ``yyyy-MM-dd HH:mm:ss`` time, and fields 8 to 11 are the
text ``null`` or comma-separated integers (trailing commas allowed). ``null`` becomes NULL
in the keyword and the lists, ``-1`` becomes NULL in the click ids. Text is not trimmed.

Parsing is narrow - a projection and a one-row generator of built-in expressions - so it
runs in the same stage as the scan and whatever follows, and never shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.text import is_integer_text, split_fields, strip_one_cr

#: Typed action columns in field order, with their Spark types.
ACTION_FIELDS: list[tuple[str, str]] = [
    ("date", "string"),
    ("user_id", "bigint"),
    ("session_id", "string"),
    ("page_id", "bigint"),
    ("action_time", "timestamp_ntz"),
    ("search_keyword", "string"),
    ("click_category_id", "bigint"),
    ("click_product_id", "bigint"),
    ("order_category_ids", "string"),
    ("order_product_ids", "string"),
    ("pay_category_ids", "string"),
    ("pay_product_ids", "string"),
    ("city_id", "bigint"),
]
ACTION_NAMES: list[str] = [name for name, _ in ACTION_FIELDS]
#: Columns of a typed action table: the 13 fields plus the arrival time.
ACTION_COLUMNS: list[str] = ACTION_NAMES + ["received_at"]
#: Schema of a typed action table, as DDL.
ACTION_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in ACTION_FIELDS) + ", received_at timestamp"

_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"
# Possessive repeats: a plain repeated group recurses once per id, and a list of a thousand
# ids would overflow the task's stack.
_LIST = "(?:null|-?[0-9]++(?:,-?[0-9]++)*+,*+)"
_ID_LIST = f"^{_LIST}\\z"

# The whole-line form of the field checks: 13 fields with their shapes, then optional
# extra fields, then at most one carriage return. One compiled regex, one pass per line.


def _line_of(integer: str) -> str:
    return (f"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}_{integer}_[^_]*+_{integer}_"
            f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}_[^_]*+_{integer}_{integer}_"
            + "_".join([_LIST] * 4) + f"_{integer}(?:_|\r?\\z)")


_LINE = _line_of("-?[0-9]++")
# Integers of up to 18 digits fit in a bigint.
_SHORT_LINE = _line_of("-?[0-9]{1,18}+")


def _is_date(c: Column) -> Column:
    return F.coalesce(c.rlike(_DATE) & c.try_cast("date").isNotNull(), F.lit(False))


def _is_time(c: Column) -> Column:
    return F.coalesce(c.rlike(_TIME) & c.try_cast("timestamp_ntz").isNotNull(), F.lit(False))


def _is_id_list(c: Column) -> Column:
    return F.coalesce(c.rlike(_ID_LIST), F.lit(False))


def is_valid_action_line(line: Column) -> Column:
    """True when a raw line is a valid user action (see the module notes).

    The shape test is a single anchored regex; the calendar checks then read field 0
    at its fixed position and field 4 after the fourth separator. Only a line that fails the
    test for short integers is split, to see whether its ids fit in a bigint.
    """
    fields = split_fields(strip_one_cr(line), "_")
    fit = reduce(Column.__and__, (F.get(fields, i).try_cast("bigint").isNotNull()
                                  for i in (1, 3, 6, 7, 12)))
    time_text = F.substring_index(F.substring_index(line, "_", 5), "_", -1)
    return F.coalesce(
        F.when(line.rlike(_SHORT_LINE), F.lit(True)).otherwise(line.rlike(_LINE) & fit)
        & F.substring(line, 1, 10).try_cast("date").isNotNull()
        & time_text.try_cast("timestamp_ntz").isNotNull(),
        F.lit(False))


def reject_reason(line: Column) -> Column:
    """The first failed check of an invalid line (field by field); NULL for a valid one."""
    fields = split_fields(strip_one_cr(line), "_")
    f = [F.get(fields, i) for i in range(13)]
    detail = (F.when(line.isNull(), F.lit("missing line"))
              .when(F.size(fields) < 13, F.lit("fewer than 13 fields"))
              .when(~_is_date(f[0]), F.lit("bad date"))
              .when(~is_integer_text(f[1]), F.lit("bad user_id"))
              .when(~is_integer_text(f[3]), F.lit("bad page_id"))
              .when(~_is_time(f[4]), F.lit("bad action_time"))
              .when(~is_integer_text(f[6]), F.lit("bad click_category_id"))
              .when(~is_integer_text(f[7]), F.lit("bad click_product_id"))
              .when(~_is_id_list(f[8]), F.lit("bad order_category_ids"))
              .when(~_is_id_list(f[9]), F.lit("bad order_product_ids"))
              .when(~_is_id_list(f[10]), F.lit("bad pay_category_ids"))
              .when(~_is_id_list(f[11]), F.lit("bad pay_product_ids"))
              .when(~is_integer_text(f[12]), F.lit("bad city_id"))
              .otherwise(F.lit("bad field")))
    return F.when(is_valid_action_line(line), F.lit(None).cast("string")).otherwise(detail)


def _typed_fields(fields: Column) -> list[tuple[str, Column]]:
    """(name, expression) of every typed field, read from the split line."""
    f = [F.get(fields, i) for i in range(13)]

    def text_or_null(i: int) -> Column:
        return F.when(f[i] != F.lit("null"), f[i])

    def id_or_null(i: int) -> Column:
        return F.nullif(f[i].cast("bigint"), F.lit(-1))

    return [
        ("date", f[0]),
        ("user_id", f[1].cast("bigint")),
        ("session_id", f[2]),
        ("page_id", f[3].cast("bigint")),
        ("action_time", f[4].cast("timestamp_ntz")),
        ("search_keyword", text_or_null(5)),
        ("click_category_id", id_or_null(6)),
        ("click_product_id", id_or_null(7)),
        ("order_category_ids", text_or_null(8)),
        ("order_product_ids", text_or_null(9)),
        ("pay_category_ids", text_or_null(10)),
        ("pay_product_ids", text_or_null(11)),
        ("city_id", f[12].cast("bigint")),
    ]


def user_actions(raw: DataFrame, keep_line: bool = False, line_col: str = "line") -> DataFrame:
    """Typed actions of the valid lines, repeats kept (``ACTION_COLUMNS``).

    One projection tests each line and splits it once; a one-row ``inline`` then emits
    the typed fields of valid lines (an invalid line yields no row). There is no filter
    for the optimizer to push below an exchange or to copy into every later predicate:
    filters that queries put on typed columns stay above the generator.
    """
    extra = [line_col] if keep_line else []
    others = [c for c in raw.columns if c != line_col]
    staged = raw.select(*raw.columns,
                        is_valid_action_line(F.col(line_col)).alias("__valid"),
                        split_fields(strip_one_cr(F.col(line_col)), "_").alias("__fields"))
    typed = F.struct(*[c.alias(name) for name, c in _typed_fields(F.col("__fields"))])
    return staged.select(F.inline(F.when(F.col("__valid"), F.array(typed))), *others, *extra)


def rejected_user_actions(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Invalid lines with their other columns and the first failed check."""
    line = F.col(line_col)
    return (raw.where(~is_valid_action_line(line))
            .select(*raw.columns, reject_reason(line).alias("reject_reason")))


def parse_user_actions(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Every raw row with its typed fields (NULL when invalid) and ``reject_reason``."""
    fields = split_fields(strip_one_cr(F.col(line_col)), "_")
    judged = raw.select("*", fields.alias("__fields"),
                        reject_reason(F.col(line_col)).alias("reject_reason"))
    valid = F.col("reject_reason").isNull()
    typed = [F.when(valid, c).alias(name) for name, c in _typed_fields(F.col("__fields"))]
    return judged.select(*raw.columns, *typed, "reject_reason")


def format_action_line() -> Column:
    """The 13 fields of a typed action joined by ``_`` as the collector wrote them."""
    def text(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit("null"))

    def click(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("-1"))

    return F.concat_ws(
        "_",
        F.col("date"), F.col("user_id").cast("string"), F.col("session_id"),
        F.col("page_id").cast("string"),
        F.date_format(F.col("action_time"), "yyyy-MM-dd HH:mm:ss"),
        text("search_keyword"), click("click_category_id"), click("click_product_id"),
        text("order_category_ids"), text("order_product_ids"),
        text("pay_category_ids"), text("pay_product_ids"),
        F.col("city_id").cast("string"),
    )


def read_action_table(spark: SparkSession, path: str) -> DataFrame:
    """A typed action table written by the ingest jobs (possibly folder-partitioned by
    date), with its declared schema and column order.

    Reports run over this table read only the columns they use and, with a date filter,
    only the folders of those dates.
    """
    return spark.read.schema(ACTION_SCHEMA).parquet(path).select(*ACTION_COLUMNS)
