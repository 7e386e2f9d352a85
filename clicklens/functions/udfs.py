"""Functions registered for SQL text: scalar functions and aggregates.

* The greeting is a SQL-language function (``CREATE TEMPORARY FUNCTION ... RETURN``): it
  runs in the JVM like any built-in expression, with no Python round trip.
* ``register_scalar`` registers a user's Python function as an Arrow-batched pandas UDF.
* ``register_aggregate`` registers any aggregate that a user writes over a group's values.
  Spark counts each distinct value per group first and the function gets those counts, so a
  group costs as much as it has different values, however many rows it has. The function
  stands beside ``count``, ``sum`` and all other aggregates in one SELECT.
* ``register_state_aggregate`` registers a user's aggregate over *partial states* such as sum
  and count, for groups with more different values than a task can hold. SQL first reduces
  every group with built-in partial aggregation and the registered aggregate only merges those
  states. ``aggregate_by_group_sql`` writes that SQL; the mean is registered this way.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, DoubleType

#: Greeting prefix of the greeting function.
GREETING = "hello:"


def greeting(name: Column) -> Column:
    """``hello:`` followed by the name as stored; a NULL name is written ``null``."""
    return F.concat(F.lit(GREETING), F.coalesce(name, F.lit("null")))


def register_greeting(spark: SparkSession, function: str = "greet") -> str:
    """Register the greeting as a temporary SQL function named ``function``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function}(name STRING) RETURNS STRING "
              f"RETURN concat('{GREETING}', coalesce(name, 'null'))")
    return function


def register_scalar(spark: SparkSession, function: str,
                    fn: Callable[[pd.Series], pd.Series], return_type: DataType | str):
    """Register a vectorised Python function (Series to Series) for SQL text."""
    return spark.udf.register(function, F.pandas_udf(fn, return_type))


def sum_or_zero(c: Column | str) -> Column:
    """Sum as a double, 0.0 when there is no non-NULL value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col.cast("double")), F.lit(0.0))


def mean_or_nan(c: Column | str) -> Column:
    """Mean as a double, NaN when there is no non-NULL value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.avg(col.cast("double")), F.lit(float("nan")))


def register_aggregate(spark: SparkSession, function: str,
                       aggregate: Callable[[pd.Series, pd.Series], object],
                       return_type: DataType | str) -> str:
    """Register ``aggregate(values, counts)`` for SQL text under the name ``function``.

    SQL calls it on a group's counted values, a list of (value, number of rows)::

        SELECT shop, sum(n) AS orders, median_price(collect_list(struct(price, n))) AS price
        FROM (SELECT shop, price, count(*) AS n FROM orders GROUP BY shop, price)
        GROUP BY shop

    ``aggregate`` gets the distinct values of one group, in rising order, and how often each
    occurs; what it returns is the group's result, None for NULL. Equal values are added up
    first, so the inner query may group by further columns too. NULL values are left out, as
    by the built-in aggregates; a group without any other value gives two empty Series.
    """
    kind = to_arrow_type(_data_type(return_type))

    def run(groups: pa.Array) -> pa.Array:
        group = pa.array(np.repeat(np.arange(len(groups)), groups.value_lengths().fill_null(0).to_numpy()))
        value, n = groups.flatten().flatten()
        counted = (pa.table({"group": group, "value": value, "n": n}).filter(value.is_valid())
                   .group_by(["group", "value"]).aggregate([("n", "sum")])
                   .sort_by([("group", "ascending"), ("value", "ascending")]))
        ends = np.searchsorted(counted["group"].to_numpy(), np.arange(len(groups) + 1)).tolist()
        values, counts = counted["value"].to_pandas(), counted["n_sum"].to_pandas()
        return pa.array([aggregate(values.iloc[a:b], counts.iloc[a:b]) for a, b in zip(ends, ends[1:])], kind)

    spark.udf.register(function, F.arrow_udf(run, return_type))
    return function


def _data_type(name: DataType | str) -> DataType:
    return name if isinstance(name, DataType) else DataType.fromDDL(name)


def register_state_aggregate(spark: SparkSession, function: str, merge: Callable[..., object],
                             return_type: DataType | str) -> str:
    """Register ``function(state, ...)``: the result of a group from its partial states.

    ``merge`` takes one Series per state and returns a single value; its parameters and
    result are annotated (``pd.Series``, ``float``), which marks it as an aggregate.
    """
    spark.udf.register(function, F.pandas_udf(merge, return_type))
    return function


def aggregate_by_group_sql(view: str, key: str, function: str, states: dict[str, str],
                           result: str = "result") -> str:
    """SQL text calling a registered aggregate per ``key``.

    ``states`` names each partial state and gives the built-in aggregate that makes it, in
    the order of the function's arguments: ``{"part_sum": "sum(price)"}``.
    """
    parts = ", ".join(f"{made} AS {name}" for name, made in states.items())
    return (f"SELECT {key}, {function}({', '.join(states)}) AS {result} "
            f"FROM (SELECT {key}, {parts} FROM {view} GROUP BY {key}) partial GROUP BY {key}")


def register_mean_aggregate(spark: SparkSession, function: str = "mean_or_nan") -> str:
    """Register ``function(part_sum, part_count)``: merges partial (sum, count) states.

    The merge function is defined locally so it is shipped to the Python workers by
    value; they need not have this package installed.
    """
    def merge_means(part_sum: pd.Series, part_count: pd.Series) -> float:
        n = part_count.sum()
        return float(part_sum.sum() / n) if n else float("nan")

    return register_state_aggregate(spark, function, merge_means, DoubleType())


def mean_by_group_sql(view: str, key: str, value: str, function: str) -> str:
    """SQL text calling the registered mean aggregate per ``key`` over partial states.

    Arrow turns a NaN returned by a pandas function into NULL, so the NaN of an empty
    group is restored around the call.
    """
    means = aggregate_by_group_sql(view, key, function, {
        "part_sum": f"sum(CAST({value} AS DOUBLE))", "part_count": f"count({value})"}, "mean")
    return f"SELECT {key}, coalesce(mean, double('NaN')) AS avg_{value} FROM ({means}) means"
