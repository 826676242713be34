"""Streaming upserts into keyed catalog tables (hotels, authors).

Each micro-batch is merged into the keyed table by key, the row with the
greatest ordering tuple winning. The ordering columns are stored with the rows,
so a late write older than the stored one loses and a redelivered write
changes nothing, whatever the batch sizes. Rows without a key are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.streaming.sources import parquet_stream
from kestrel.streaming.tables import VersionedTable, once, write_batch_part, run_until_caught_up


def keyed_upsert_stream(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    root: str,
    checkpoint: str,
    key: list[str],
    order: list[str],
    columns: list[str],
    initial: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert every batch of rows landed in ``source`` into ``root/table``; return the
    current table with ``key`` and ``columns``."""
    stream = parquet_stream(spark, source, schema, max_files_per_trigger)
    table = VersionedTable(spark, f"{root}/table")
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(k).isNotNull()

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch_part(batch.where(~has_key), f"{root}/rejected", batch_id)
        rows = batch.where(has_key).select(*key, *columns, *order)
        table.upsert(rows, batch_id, key, order, initial=initial)

    run_until_caught_up(stream.writeStream.foreachBatch(once(process)), checkpoint)
    current = table.read()
    if current is None:
        current = initial if initial is not None else spark.createDataFrame([], stream.schema)
    return current.select(*key, *columns)


HOTEL_COLUMNS = ["name", "address", "rooms"]


def hotel_writes_stream(
    spark: SparkSession, source: str, schema: StructType | str, root: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The keyed hotel table after every write landed in ``source``."""
    return keyed_upsert_stream(
        spark, source, schema, root, checkpoint, ["hotel_id"], ["written_at", "write_id"],
        HOTEL_COLUMNS, max_files_per_trigger=max_files_per_trigger,
    )


def author_changes_stream(
    spark: SparkSession, authors: DataFrame, source: str, schema: StructType | str, root: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The author table ``(author_id, name)`` after every name change landed in ``source``.

    ``authors`` is the starting table; its rows carry no change time, so any
    change of the same author replaces them.
    """
    initial = authors.select(
        "author_id", "name",
        F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("bigint").alias("change_id"),
    )
    return keyed_upsert_stream(
        spark, source, schema, root, checkpoint, ["author_id"], ["changed_at", "change_id"],
        ["name"], initial=initial, max_files_per_trigger=max_files_per_trigger,
    )
