"""Row multiplicity and global positions, without funnelling rows into one task.

``repeat_rows`` expands a count column into that many copies of a row. Counts
up to ``chunk`` expand in place; larger counts are first cut into chunk rows,
which are few, spread over tasks by a shuffle of those chunk rows only, and
expanded there. No array longer than ``chunk`` is ever built.

``with_position`` numbers rows 1..N in a global order. The sorted rows are
checkpointed (so their partitioning is fixed), each partition's size is
counted, and a row's position is its partition's offset plus its index within
the partition. Only one row per partition reaches the offset computation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.config import checkpoint_root

REPEAT_CHUNK = 4096


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = REPEAT_CHUNK, index_col: str | None = None
) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with count <= 0 vanish); drops the count.

    With ``index_col``, each copy also carries its 0-based copy number, which
    makes otherwise equal copies distinct (for example as a sort tie-breaker).
    """
    cols = [c for c in df.columns if c != count_col]
    keep = cols + ([index_col] if index_col else [])
    n = F.col(count_col).cast("long")
    small = (
        df.where(n.between(1, chunk))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), n.cast("int"))))
        .withColumn(index_col or "_copy", (F.col("_copy") - 1).cast("long"))
        .select(*keep)
    )
    big = (
        df.where(n > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("int"))))
        .withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk).cast("int"))
        .repartition(*cols, "_chunk")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size"))))
        .withColumn(index_col or "_copy", (F.col("_chunk") * chunk + F.col("_copy") - 1).cast("long"))
        .select(*keep)
    )
    return small.unionByName(big)


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], pos_col: str = "pos"
) -> DataFrame:
    """Add a 1-based ``pos_col`` following ``order_by``; equal keys get distinct positions."""
    spark = df.sparkSession
    checkpoint_root(spark)
    sorted_rows = df.orderBy(*order_by).checkpoint(eager=True)
    tagged = sorted_rows.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    in_part = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, F.col("_offset") + in_part + F.lit(1))
        .drop("_part", "_mono", "_offset")
    )
