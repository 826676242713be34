"""Load monitoring over the raw line tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.common import decoded

RAW_TABLES = ("link_lines", "record_lines", "doc_lines")


def raw_line_validation_report(
    spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = RAW_TABLES
) -> DataFrame:
    """``source_table, source_file, n_lines, n_valid, n_invalid`` per input file."""
    parts = [
        decoded(spark, tables_dir, t).select(F.lit(t).alias("source_table"), "source_file", "valid")
        for t in tables
    ]
    lines = reduce(DataFrame.unionByName, parts)
    return lines.groupBy("source_table", "source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("valid")).alias("n_valid"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
    )
