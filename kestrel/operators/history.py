"""Order within a key over time: neighbours, running totals and past states.

A plain window puts all rows of a key into one task. Here each key is cut at days, so a key that
holds a large share of the rows is spread over many tasks; only one row for each key and day is
compared across days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _by_day(df: DataFrame, time: str, value: Column) -> DataFrame:
    return df.withColumns({"_day": F.unix_date(F.to_date(time)), "_value": value})


def _with_days(rows: DataFrame, days: DataFrame, key: str) -> DataFrame:
    """Join what is known of each key and day (``_key, _on, _beyond``) to its rows."""
    return rows.join(days, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_on")))


def with_neighbour(
    df: DataFrame, key: str, time: str, tie: str, value: Column, name: str, after: bool = True
) -> DataFrame:
    """Add ``value`` of the next row (or, unless ``after``, the previous one) of the same key.

    Rows are ordered by ``time``, then ``tie``; the last (or first) of a key gets null. Rows
    without a key or a time are left out.
    """
    rows = _by_day(df, time, F.struct(value.alias("v")))
    order = [F.col(c).asc() if after else F.col(c).desc() for c in (time, tie)]
    within = F.lead("_value").over(Window.partitionBy(key, "_day").orderBy(*order))
    outer = (F.min_by if after else F.max_by)("_value", F.struct(time, tie)).alias("_outer")
    apart = Window.partitionBy(key).orderBy(F.col("_day").asc() if after else F.col("_day").desc())
    days = rows.groupBy(key, "_day").agg(outer)
    days = days.select(F.col(key).alias("_key"), F.col("_day").alias("_on"), F.lead("_outer").over(apart).alias("_beyond"))
    joined = _with_days(rows.withColumn("_within", within), days, key)
    return joined.select(*df.columns, F.coalesce("_within", "_beyond")["v"].alias(name))


def with_running_total(df: DataFrame, key: str, time: str, tie: str, value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over a row and all before it in its key, by ``time``, then ``tie``.

    With the value 1 this numbers the rows of each key. Rows without a key or a time are left out.
    """
    rows = _by_day(df, time, value)
    so_far = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = F.sum("_value").over(so_far.partitionBy(key, "_day").orderBy(time, tie))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, "_day").agg(F.sum("_value").alias("_sum"))
    days = days.select(F.col(key).alias("_key"), F.col("_day").alias("_on"), F.sum("_sum").over(earlier).alias("_beyond"))
    joined = _with_days(rows.withColumn("_within", within), days, key)
    return joined.select(*df.columns, (F.col("_within") + F.coalesce("_beyond", F.lit(0))).alias(name))


def as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The rows of a history that were in force at an instant: at most one for each key."""
    at = F.lit(instant)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
