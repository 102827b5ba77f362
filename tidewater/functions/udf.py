"""User-defined functions, for logic the built-in column functions cannot express.

Preference order: a SQL function whose body is a native expression (stays in
code generation), then an Arrow-batched pandas function; never a per-row
Python function in the hot path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Make ``body`` (a SQL expression over ``params``) callable from SQL as ``name``.

    Example: ``register_sql_function(spark, "trim_upper", "s STRING", "STRING",
    "upper(regexp_replace(s, '^[\\\\x00-\\\\x20]+|[\\\\x00-\\\\x20]+$', ''))")``.
    The body is inlined into the plan, so the function is as fast as the
    expression itself.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def pandas_column(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap a vectorised pandas function (Series in, Series out) as a column function.

    Rows travel to Python in Arrow batches, not one at a time.
    """
    return pandas_udf(fn, return_type)


def reduce_by_key(df: DataFrame, key: str, value: str, fn: Callable[[pd.Series], float],
                  return_type: str = "double", out: str | None = None) -> DataFrame:
    """Reduce each key's values with a user function (a grouped-aggregate pandas UDF).

    A grouped-aggregate pandas UDF has no partial step: each key's values
    meet in one task.  Use a built-in aggregate (``F.min``, ``F.sum``...)
    where one exists; this is for reductions Spark does not have.
    """
    agg = pandas_udf(fn, return_type)
    return df.groupBy(key).agg(agg(F.col(value)).alias(out or value))


def merge_by_key(df: DataFrame, keys: list[str], value: str, fn: Callable[[Any, Any], Any], return_type: str = "double") -> DataFrame:
    """Reduce each key's values with a user function that merges two values into one.

    ``fn`` must not depend on the order of the values, and nulls are left out.  Every task merges
    the values of a key in each Arrow batch before the shuffle and those of a share of the
    batches after it, so a key with most of the rows is merged in many tasks first.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast(return_type).alias(value))

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.groupby(keys, dropna=False, sort=False, as_index=False)[value].agg(lambda v: reduce(fn, v))[[*keys, value]]

    once = rows.mapInPandas(merged, rows.schema)
    def merge_values(values: pd.Series) -> float:
        return reduce(fn, values)

    merge_all = pandas_udf(merge_values, return_type)
    share = F.pmod(F.spark_partition_id(), F.lit(64)).alias("_share")
    shares = once.select("*", share).groupBy(*keys, "_share").agg(merge_all(value).alias(value))
    return shares.groupBy(*keys).agg(merge_all(value).alias(value))


def rows_per_input(df: DataFrame, fn: Callable, schema: str, cols: list[str]) -> DataFrame:
    """Apply a user table function that yields any number of rows per input row.

    ``fn(*values)`` is a generator of tuples matching ``schema``; its rows are
    joined laterally to the input row they came from.
    """

    class _Rows:
        def eval(self, *values):
            yield from fn(*values)

    table_fn = udtf(_Rows, returnType=schema)
    return df.lateralJoin(table_fn(*[F.col(c).outer() for c in cols]))
