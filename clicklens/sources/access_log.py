"""The web-server log: ``IP - - dd/MM/yyyy:HH:mm:ss +0000 METHOD URL`` lines.

Fields are cut on single spaces the way Java's ``split(" ")`` does: a doubled space makes
an empty field (shifting the rest) and trailing empty fields are dropped. Field 3 is the
request time and field 6 the URL. Parsing is a narrow projection; no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.text import java_split, log_hour

_LOG_TIME = "^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


def log_fields(line: Column) -> Column:
    """The space-separated fields of a log line (Java split semantics)."""
    return java_split(line, " ")


def log_time(text: Column) -> Column:
    """``dd/MM/yyyy:HH:mm:ss`` as a timestamp without time zone; NULL if not a valid time."""
    iso = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"),
                   F.substring(text, 1, 2), F.lit(" "), F.substring(text, 12, 8))
    return F.when(text.rlike(_LOG_TIME), iso.try_cast("timestamp_ntz"))


def split_access_log(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Raw rows plus their field array ``__fields`` (computed once)."""
    return raw.select("*", log_fields(F.col(line_col)).alias("__fields"))


def parse_access_log(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Every raw row with typed request fields and ``reject_reason`` (NULL when valid)."""
    fields = split_access_log(raw, line_col)
    timed = fields.select("*", log_time(F.get(F.col("__fields"), 3)).alias("__time"))
    reason = (F.when(F.size("__fields") < 7, F.lit("fewer than 7 fields"))
              .when(F.col("__time").isNull(), F.lit("bad request time")))
    return timed.select(
        *raw.columns,
        F.get(F.col("__fields"), 0).alias("ip"),
        F.col("__time").alias("request_time"),
        F.get(F.col("__fields"), 5).alias("method"),
        F.get(F.col("__fields"), 6).alias("url"),
        reason.alias("reject_reason"))


def requests(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed requests of the valid lines: ip, request_time, method, url.

    The fields are cut once per line; valid lines come out of a one-row ``inline``, so no
    filter is pushed back into repeated splits of the line.
    """
    fields = split_access_log(raw, line_col)
    timed = fields.select("__fields", log_time(F.get(F.col("__fields"), 3)).alias("__time"))
    row = F.struct(F.get(F.col("__fields"), 0).alias("ip"), F.col("__time").alias("request_time"),
                   F.get(F.col("__fields"), 5).alias("method"),
                   F.get(F.col("__fields"), 6).alias("url"))
    valid = (F.size("__fields") >= 7) & F.col("__time").isNotNull()
    return timed.select(F.inline(F.when(valid, F.array(row))))


def rejected_requests(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Malformed log lines with the reason they were set apart."""
    return (parse_access_log(raw, line_col).where(F.col("reject_reason").isNotNull())
            .select(line_col, "reject_reason"))


def request_urls(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Field 6 of every line with at least 7 fields, exactly as written."""
    fields = split_access_log(raw, line_col)
    url = F.when(F.size("__fields") >= 7, F.array(F.get(F.col("__fields"), 6)))
    return fields.select(F.explode(url).alias("url"))


def request_hours(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """The two-character hour of field 3 for lines where field 3 is long enough."""
    fields = split_access_log(raw, line_col).select(
        F.get(F.col("__fields"), 3).alias("__t"), F.size("__fields").alias("__n"))
    hour = F.when((F.col("__n") >= 4) & (F.length("__t") >= 13),
                  F.array(log_hour(F.col("__t"))))
    return fields.select(F.explode(hour).alias("hour"))
