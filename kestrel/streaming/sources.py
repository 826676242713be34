"""Streaming readers over landing folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.sources.lines import decode_lines

LINE_SCHEMA = "line_id bigint, source_file string, line string"
BATCH_BYTES = 256 << 20  # about the size of the files that one micro-batch takes


def parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of the Parquet files landing in ``folder``, oldest file first.

    A micro-batch takes up to ``max_files_per_trigger`` files, or about ``BATCH_BYTES`` of them when
    that isn't given. Each batch has a fixed cost, so many small files are then no slower than a few
    large ones, and a long backlog is still taken in parts.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(folder)


def decoded_line_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw line rows with ``valid`` and ``fields``, as ``decode_lines`` gives them."""
    return decode_lines(parquet_stream(spark, folder, LINE_SCHEMA, max_files_per_trigger))


def edge_pairs(decoded: DataFrame) -> DataFrame:
    """``a, b, forward`` of the valid links (unordered pair and direction)."""
    src, dst = F.get("fields", 0), F.get("fields", 1)
    return decoded.where(F.col("valid")).select(
        F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"), (src <= dst).alias("forward")
    )
