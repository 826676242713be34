"""Cardinality estimates and frequent items.

``approx_distinct`` uses Spark's HyperLogLog sketch aggregate (``hll_sketch_agg``,
Apache DataSketches). Sketches are fixed-size binary buffers that merge
map-side, so the shuffle carries one small sketch per task and group. With
``lg_k`` = log2 of the number of buckets, the relative standard error is about
1.04 / sqrt(2 ** lg_k): 0.41% at 16 and 0.81% at 14, several standard
deviations inside a 2% or 5% bound. Sketches could also be stored and merged
later with ``hll_union_agg``.

``heavy_hitters`` reports items whose share of all occurrences reaches a
threshold. It counts exactly with a partially aggregated ``groupBy`` and
compares against the total from a scalar subquery, so its shares carry no
error and nothing is joined against a one-row table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(
    df: DataFrame, col: str, lg_k: int = 16, by: Sequence[str] = (), out: str = "n_est"
) -> DataFrame:
    """Estimated distinct non-null values of ``col``, optionally per group."""
    sketch = F.hll_sketch_agg(F.col(col), lg_k)
    agg = F.round(F.hll_sketch_estimate(sketch)).cast("long").alias(out)
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def heavy_hitters(items: DataFrame, col: str, min_share: float) -> DataFrame:
    """``(col, share_est)`` for items making up at least ``min_share`` of all rows."""
    counts = items.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    threshold = F.lit(str(min_share)).cast("decimal(38,18)") * total
    return counts.where(F.col("_n") >= threshold).select(
        col, (F.col("_n") / total).cast("double").alias("share_est")
    )
