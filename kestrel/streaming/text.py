"""Streaming word counts and token-document index.

Both keep what each micro-batch adds: ``(word, n)`` for the counts and
``(word, doc)`` pairs for the index, so no per-word list is ever held in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.json_lines import strip_one_cr
from kestrel.functions.tokens import space_tokens
from kestrel.operators.text import postings_from_counts
from kestrel.sources.lines import quarantine
from kestrel.streaming.sources import LINE_SCHEMA, decoded_line_stream, parquet_stream
from kestrel.streaming.tables import VersionedTable, run_in_parts


def word_count_stream(
    spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running ``(word, n)`` over single-space tokens of the lines landed in ``source``."""
    lines = parquet_stream(spark, source, LINE_SCHEMA, max_files_per_trigger)
    table = VersionedTable(spark, f"{root}/counts")

    def counted(batch: DataFrame) -> DataFrame:
        words = batch.select(F.explode(space_tokens(strip_one_cr("line"))).alias("word"))
        return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def current(parts: DataFrame) -> DataFrame:
        return parts.groupBy("word").agg(F.sum("n").alias("n"))

    run_in_parts(lines, checkpoint, counted, "word string, n bigint", current, table)
    return table.current("word string, n bigint")


def word_index_stream(
    spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Token index ``(word, docs)``: sorted distinct documents per single-space token."""
    decoded = decoded_line_stream(spark, source, max_files_per_trigger)

    table = VersionedTable(spark, f"{root}/index")

    def paired(batch: DataFrame) -> DataFrame:
        words = F.explode(space_tokens(F.get("fields", 1))).alias("word")
        return batch.where(F.col("valid")).select(F.get("fields", 0).alias("doc"), words).distinct()

    def current(parts: DataFrame) -> DataFrame:
        return postings_from_counts(parts.distinct(), distinct=True)

    run_in_parts(decoded, checkpoint, paired, "doc string, word string", current, table, (quarantine, f"{root}/rejected"))
    return table.current("word string, docs array<string>")
