"""Employee records from raw JSON Lines.

A row is valid when its text is one complete JSON object with nothing after it. An object
that names a key twice is rejected, since it doesn't say which value counts. ``name`` is kept only when it
is a JSON string and ``salary`` only when it is a JSON number (then widened to double);
anything else becomes NULL. Parsing uses Spark's variant type, which records each
value's JSON type, so ``"salary": "12"`` (a string) is told apart from ``12``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def parse_employee_json(raw: DataFrame, json_col: str = "json") -> DataFrame:
    """Every raw row with ``name``, ``salary`` and ``reject_reason`` (NULL when valid)."""
    # The parser stops after the first value. Inside brackets of both kinds, text that
    # follows the object breaks the syntax or makes a second element.
    text = F.col(json_col)
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$",
                               "array<variant>")
    alone = (F.size(listed) == 1) & F.try_parse_json(
        F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull() & text.rlike("\\}\\s*\\z")
    parsed = raw.select("*", F.when(alone | ~text.rlike("^\\s*\\{"), F.try_parse_json(text)).alias("__v"))
    v = F.col("__v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    name = F.when(_json_type(v, "$.name") == F.lit("STRING"), F.variant_get(v, "$.name", "string"))
    salary = F.when(_json_type(v, "$.salary").rlike(_NUMBER_TYPES),
                    F.variant_get(v, "$.salary", "double"))
    reason = (F.when(v.isNull(), F.lit("not complete JSON"))
              .when(~is_object, F.lit("not a JSON object")))
    return parsed.select(*raw.columns, name.alias("name"), salary.alias("salary"),
                         reason.alias("reject_reason"))


def employee_records(raw: DataFrame, json_col: str = "json") -> DataFrame:
    """(name, salary) of every valid record, repeats kept."""
    return (parse_employee_json(raw, json_col).where(F.col("reject_reason").isNull())
            .select("name", "salary"))


def rejected_employee_json(raw: DataFrame, json_col: str = "json") -> DataFrame:
    return (parse_employee_json(raw, json_col).where(F.col("reject_reason").isNotNull())
            .select(json_col, "reject_reason"))
