"""Catalog tables: namespaces, overwrite loads, create-as-select and seeded tables.

A namespace that the catalog does not know yet is created with a location under
the job output root, in a folder of its own for this application, so that a
fresh in-memory catalog never collides with files left by an earlier
application. With a persistent metastore the namespace already exists and its
own location is used.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.config import output_root
from kestrel.scratch import stored


def ensure_database(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Create the namespace if the catalog lacks it; return its name.

    A new namespace is placed under ``root`` (default: the job output root).
    """
    if not spark.catalog.databaseExists(name):
        app = spark.sparkContext.applicationId
        location = f"{root or output_root(spark)}/catalog/{app}/{name}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def _split(table: str) -> tuple[str | None, str]:
    if "." in table:
        db, name = table.split(".", 1)
        return db, name
    return None, table


def _prepare(spark: SparkSession, table: str) -> None:
    db, _ = _split(table)
    if db:
        ensure_database(spark, db)


def overwrite_table(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a table's contents (and schema) with ``df``; return the table."""
    spark = df.sparkSession
    _prepare(spark, table)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return spark.table(table)


def materialize(df: DataFrame, table: str) -> DataFrame:
    """``CREATE TABLE AS SELECT``: fails if the table exists; return the table."""
    spark = df.sparkSession
    _prepare(spark, table)
    df.write.mode("errorifexists").format("parquet").saveAsTable(table)
    return spark.table(table)


def load_lines_table(lines: DataFrame, table: str, line_col: str = "line") -> DataFrame:
    """Replace a one-column ``line`` table with the given lines (files stay in place)."""
    return overwrite_table(lines.select(lines[line_col].alias("line")), table)


def load_text_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Replace a one-column ``line`` table with the lines of the text files at ``path``.

    The files stay where they are (a table load that moves them is not needed).
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return load_lines_table(lines, table)


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType | str,
    rows: DataFrame | None = None,
    replace: bool = True,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Drop (when ``replace``), recreate and optionally seed a namespaced table.

    ``rows`` is cast to ``schema`` column by column, so map and list columns keep
    their declared types.
    """
    _prepare(spark, table)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    seed = rows if rows is not None else spark.createDataFrame([], schema)
    seed = seed.to(schema)
    writer = seed.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return spark.table(table)


@contextmanager
def _only_given_partitions(spark: SparkSession) -> Iterator[None]:
    """Within this block an overwriting insert replaces the partitions it has rows for, and no others."""
    name = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(name)
    spark.conf.set(name, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def upsert_partitions(rows: DataFrame, table: str, key: str, order: Sequence[str], partition: str) -> DataFrame:
    """Insert or replace rows of a partitioned table by key, rewriting only the partitions they fall in.

    ``partition`` is a column that follows from the key. Of the old row and all new ones of a key
    the one with the greatest ``order`` stays, so the same rows can be loaded again without effect.
    Returns, for each key in ``rows``, its row ``before`` (null for a new key) and ``after``. What the
    partitions will hold is stored first: a failed write can be repeated from there.
    """
    spark = rows.sparkSession
    columns = spark.table(table).columns
    touched = [row[0] for row in rows.select(partition).distinct().collect()]  # no more than the table has partitions
    old = spark.table(table).where(F.col(partition).isin(touched)).withColumn("_new", F.lit(False))
    both = old.unionByName(rows.select(*columns).withColumn("_new", F.lit(True)))
    row, place = F.struct(*columns), F.struct(*order)
    merged = both.groupBy(key).agg(
        F.max_by(row, place).alias("after"), F.max_by(F.when(~F.col("_new"), row), F.when(~F.col("_new"), place)).alias("before"),
        F.max("_new").alias("loaded"),
    )
    merged = stored(merged, "merged")
    with _only_given_partitions(spark):
        merged.select("after.*").hint("rebalance", partition).write.insertInto(table, overwrite=True)
    return merged.where("loaded").select(key, "before", "after")


def write_sorted(df: DataFrame, table: str, by: Sequence[str]) -> DataFrame:
    """Replace a table, with its rows in the order of ``by`` across and within files.

    The rows of one value of ``by[0]`` lie together, in few files and row groups. Their least and
    greatest values and a Bloom filter let a read of one value skip the others.
    """
    spark = df.sparkSession
    _prepare(spark, table)
    rows = df.repartitionByRange(*by).sortWithinPartitions(*by)
    writer = rows.write.mode("overwrite").format("parquet").option(f"parquet.bloom.filter.enabled#{by[0]}", "true")
    writer.saveAsTable(table)
    return spark.table(table)
