"""Keyed tables: upserts, patches, lookups and re-keyed views.

A keyed table has one row per key. Writes and changes arrive as rows with an
ordering (a write time, then a write id); the latest one per key wins, however
the rows arrive. The winner is picked with a ``max_by`` aggregate over a
struct of the ordering columns, which combines map-side, so a key that takes a
large share of the writes does not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.times import local_year


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def latest_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Output columns: ``key`` then ``columns`` (default: every other column).
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in key]
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*columns), F.struct(*_cols(order))).alias("_row"))
        .select(*key, *[F.col("_row")[c].alias(c) for c in columns])
    )


def upsert(
    base: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Insert or replace whole rows by key; a later ``order`` beats an earlier one."""
    return latest_by_key(base.unionByName(rows, allowMissingColumns=True), key, order, columns)


def patch(
    base: DataFrame, changes: DataFrame, key: Sequence[str], order: Sequence[str],
    set_columns: Sequence[str],
) -> DataFrame:
    """Set ``set_columns`` by key from the latest change; keep other columns.

    A change may set a value to null. A key absent from ``base`` creates a row
    whose other columns are null. ``base`` must have one row per key.
    """
    latest = changes.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in set_columns]), F.struct(*_cols(order))).alias("_chg")
    )
    joined = base.join(latest, list(key), "full")
    out = []
    for c in base.columns:
        if c in key:
            out.append(F.col(c))
        elif c in set_columns:
            out.append(F.when(F.col("_chg").isNotNull(), F.col("_chg")[c]).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def lookup(
    df: DataFrame, where: Mapping[str, object] | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Rows whose columns equal the given values (pushed to the scan), projected."""
    out = df
    for c, v in (where or {}).items():
        out = out.where(F.col(c) == F.lit(v))
    return out.select(*columns) if columns else out


def rekey_by_map(df: DataFrame, map_col: str, key_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per (row, key of ``map_col``): ``key_name`` then ``columns``."""
    return df.select(F.explode(F.map_keys(F.col(map_col))).alias(key_name), *columns)


def rekey_by_year(
    df: DataFrame, ts_col: str, columns: Sequence[str], offset: str = "+0300", year_col: str = "year"
) -> DataFrame:
    """Rows with a non-null instant, keyed by its calendar year at a fixed UTC offset.

    The year is taken where the date was entered, so midnight on 1 January at
    +03:00 belongs to the new year although it is still December in UTC. Write
    the result with ``partitionBy(year_col)`` for year-pruned reads.
    """
    return df.where(F.col(ts_col).isNotNull()).select(
        local_year(ts_col, offset).alias(year_col), *columns
    )


def member_totals(members: DataFrame, credits: DataFrame, key: str, total_col: str) -> DataFrame:
    """Each member with its number of credit rows (0 when none)."""
    counts = credits.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return members.join(counts, key, "left").withColumn(
        total_col, F.coalesce(F.col("_n"), F.lit(0).cast("long"))
    ).drop("_n")
