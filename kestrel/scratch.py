"""Intermediate results that are written once and read back.

Storing a result cuts its lineage, so a lost executor costs a reread and not a
recomputation, and it lets adaptive execution split skewed joins, which it only
does when both sides of a join come straight from a shuffle of stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kestrel.config import checkpoint_root, run_id


def stored(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/kestrel_scratch/{name}_{run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
