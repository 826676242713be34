"""Readers for the tables that the corpus jobs work on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def text_or_empty(name: str = "text") -> Column:
    """The text column, with the empty string for null."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the ids that no model may learn labels from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))
