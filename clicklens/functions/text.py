"""Text column expressions: Java-style splitting, fixed-position fields, formatting.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally.

    A single character that is not a regex metacharacter is returned as is: Java's
    ``String.split`` then takes its fast path and compiles no pattern per row.
    """
    if len(sep) == 1 and sep not in ".$|()[]{}^?*+\\":
        return sep
    return "\\Q" + sep + "\\E"


def java_split(c: ColumnLike, sep: str = " ") -> Column:
    """Split on a literal separator the way Java's ``String.split`` does.

    Leading and inner empty tokens are kept and trailing empty tokens dropped, so an
    empty string gives one empty token and a string made only of separators gives none.
    """
    text = _col(c)
    if len(sep) == 1:
        stripped = F.rtrim(text, F.lit(sep))
    else:
        stripped = F.regexp_replace(text, "(?:" + _quote(sep) + ")+\\z", "")
    return (F.when(text == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, _quote(sep), -1)))


def split_fields(c: ColumnLike, sep: str) -> Column:
    """Split on a literal separator keeping every field, trailing empty ones included."""
    return F.split(_col(c), _quote(sep), -1)


def field_at(c: ColumnLike, sep: str, i: int) -> Column:
    """Field ``i`` (0-based) of a Java-style split; NULL when the line is shorter."""
    return F.get(java_split(c, sep), i)


def strip_one_cr(c: ColumnLike) -> Column:
    """Remove one trailing carriage return, as left by a CRLF writer."""
    text = _col(c)
    return F.when(text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def log_hour(c: ColumnLike) -> Column:
    """Characters 12 and 13 (1-based) of a log time such as ``01/03/2024:13:05:00``."""
    return F.substring(_col(c), 12, 2)


def first_char(c: ColumnLike) -> Column:
    """The first character of a string, exactly as written."""
    return F.substring(_col(c), 1, 1)


def sentinel_to_null(c: ColumnLike, marker) -> Column:
    """NULL where the value equals an 'absent' marker such as -1 or the text null."""
    return F.nullif(_col(c), F.lit(marker))


def id_list(c: ColumnLike) -> Column:
    """A validated comma-separated id list (trailing commas allowed) as array<bigint>.

    An id that doesn't fit in a bigint can't name a product or category and is left out.
    """
    return F.filter(F.transform(java_split(c, ","), lambda x: x.try_cast("bigint")),
                    lambda x: x.isNotNull())


def join_fields(sep: str, *cols: ColumnLike) -> Column:
    """Concatenate columns with a separator, writing NULL as the text ``null``."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols])


def percent(part: ColumnLike, total: ColumnLike) -> Column:
    """``part / total`` as a percentage with two decimals, rounded half to even (``3.12%``).

    Both are whole numbers and so is all arithmetic: a double can't tell which side of a
    tie a share such as 3/4000 lies on.
    """
    scaled = _col(part).cast("decimal(38,0)") * 10000
    total = _col(total).cast("decimal(38,0)")
    rest = (scaled % total).cast("decimal(38,0)") * 2
    whole = F.floor((scaled - scaled % total) / total).cast("bigint")
    up = (rest > total) | ((rest == total) & (whole % 2 == 1))
    hundredths = whole + up.cast("bigint")
    return F.concat(F.floor(hundredths / 100).cast("string"), F.lit("."),
                    F.lpad((hundredths % 100).cast("string"), 2, "0"), F.lit("%"))


def is_integer_text(c: ColumnLike) -> Column:
    """True for an optionally negative run of digits that fits in a bigint."""
    text = _col(c)
    return F.coalesce(text.rlike("^-?[0-9]+\\z") & text.try_cast("bigint").isNotNull(), F.lit(False))


def flatten_mixed(c: ColumnLike, element_type: str = "bigint") -> Column:
    """Elements of a JSON value that is an array, or the value itself when it is a scalar.

    One level only: ``[1,2]`` gives 1 and 2, ``3`` gives 3. The input is JSON text; the
    result is an array to ``explode``.
    """
    v = F.try_parse_json(_col(c))
    as_array = F.try_variant_get(v, "$", f"array<{element_type}>")
    return F.coalesce(as_array, F.array(F.try_variant_get(v, "$", element_type)))
