"""JSON objects whose fields nobody declared: typed columns found from the values themselves.

Each text is parsed once, by Arrow batches, into its top-level fields with the kind of every
value. Kinds are then merged over all rows by an ordinary aggregation, one small row per field,
and the result decides the columns' types:

* ``bigint``  - all values are numbers without point or exponent that fit 64 bits
* ``double``  - all are numbers
* ``boolean`` - all are booleans
* ``string``  - anything else: text, mixed kinds, nested values (kept as JSON), or no value

Spark's own JSON functions can't do this: they don't tell ``1`` from ``1.0`` or a repeated key
from a broken object, and take text after the object for granted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = "map<string,struct<kind:string,value:string>>"


class _Whole(str):
    """A number written without point or exponent."""


class _Fraction(str):
    """Any other number."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _clean(text: str) -> str:
    """Text without the halves of characters that an escape may leave."""
    return text.encode("utf-8", "replace").decode()


def _field(text: str, name: str, value: object) -> dict[str, str | None]:
    if value is None:
        return {"kind": None, "value": None}
    if isinstance(value, bool):
        return {"kind": "boolean", "value": str(value).lower()}
    if isinstance(value, _Whole):
        fits = len(value) < 21 and -2 ** 63 <= int(value) < 2 ** 63
        return {"kind": "bigint" if fits else "double", "value": str(value)}
    if isinstance(value, _Fraction):
        return {"kind": "double", "value": str(value)}
    if isinstance(value, str):
        return {"kind": "string", "value": _clean(value)}
    return {"kind": "string", "value": _clean(json.dumps(json.loads(text)[name], ensure_ascii=False))}


def _fields(text: str | None) -> tuple[list | None, str | None]:
    """The fields of an object, or why the text isn't one."""
    try:
        found = json.loads(text or "", parse_int=_Whole, parse_float=_Fraction, parse_constant=_no_constant)
        if not isinstance(found, dict):
            return None, "not a JSON object"
        return [(_clean(name), _field(text, name, value)) for name, value in found.items()], None
    except RecursionError:
        return None, "nested too deeply"
    except ValueError:
        return None, "not complete JSON"


def parse_json_objects(raw: DataFrame, json_col: str = "json") -> DataFrame:
    """Every row's text as ``json``, its ``fields`` and the ``reject_reason`` of a text that isn't
    one complete JSON object. Of a repeated key, the last value counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.map_(pa.string(), pa.struct([("kind", pa.string()), ("value", pa.string())]))
        for batch in batches:
            parsed = [_fields(text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([list(dict(fields).items()) if fields is not None else None
                                            for fields, _ in parsed], kind),
                 pa.array([reason for _, reason in parsed], pa.string())],
                names=["json", "fields", "reject_reason"])

    return raw.select(F.col(json_col).cast("string").alias("json")).mapInArrow(
        run, f"json string, fields {FIELDS}, reject_reason string")


def json_field_types(parsed: DataFrame) -> DataFrame:
    """Per field: its ``type`` and in how many rows it is ``filled``."""
    values = parsed.where("reject_reason IS NULL").select(F.explode("fields").alias("field", "found"))
    kind = F.col("found.kind")
    counts = values.groupBy("field").agg(
        F.count(kind).alias("filled"), F.count_if(kind == "bigint").alias("whole"),
        F.count_if(kind.isin("bigint", "double")).alias("number"), F.count_if(kind == "boolean").alias("boolean"))
    kinds = (F.when(F.col("filled") == 0, "string").when(F.col("whole") == F.col("filled"), "bigint")
             .when(F.col("number") == F.col("filled"), "double")
             .when(F.col("boolean") == F.col("filled"), "boolean").otherwise("string"))
    return counts.select("field", kinds.alias("type"), "filled")


def column_names(fields: list[str]) -> dict[str, str]:
    """A column name per field: the field itself, numbered where it differs from an earlier one
    by case only or is empty, as tables tell columns apart by more than case."""
    taken: set[str] = set()
    names = {}
    for field in sorted(fields):
        name, number = field or "_", 1
        while name.lower() in taken:
            number += 1
            name = f"{field or '_'}_{number}"
        taken.add(name.lower())
        names[field] = name
    return names


def typed_json_records(parsed: DataFrame, types: dict[str, str]) -> DataFrame:
    """One row per valid object with a typed column per field, NULL where it is missing."""
    names = column_names(list(types))
    return parsed.where("reject_reason IS NULL").select(
        *(F.col("fields")[F.lit(field)]["value"].cast(types[field]).alias(names[field]) for field in sorted(types)))


def load_undeclared_json(raw: DataFrame, out_dir: str, json_col: str = "json") -> DataFrame:
    """Write the objects as the table ``out_dir/records`` and other rows, with the reason, as
    ``out_dir/rejected``; return the fields found (``field``, ``type``, ``filled``).

    Only the list of fields passes through the driver, as it does for any table's schema.
    """
    spark = raw.sparkSession
    parse_json_objects(raw, json_col).write.parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    json_field_types(parsed).write.parquet(f"{out_dir}/fields")
    report = spark.read.parquet(f"{out_dir}/fields")
    types = {row["field"]: row["type"] for row in report.collect()}
    if types:
        typed_json_records(parsed, types).write.parquet(f"{out_dir}/records")
    parsed.where("reject_reason IS NOT NULL").select("json", "reject_reason").write.parquet(f"{out_dir}/rejected")
    return report
