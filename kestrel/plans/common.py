"""Shared steps of the jobs: decoded line tables and output locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import output_root, run_id
from kestrel.functions.json_lines import is_string_array, strip_one_cr
from kestrel.scratch import stored
from kestrel.sinks.text import refuse_existing, write_lines
from kestrel.sources.lines import decode_lines, read_line_table


def decoded(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """``line_id, source_file, line, valid, fields`` of a raw line table."""
    return decode_lines(read_line_table(spark, tables_dir, table))


def valid_fields(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """``line_id, source_file, fields`` of the valid lines of a raw line table."""
    return fields_of_lines(read_line_table(spark, tables_dir, table))


def fields_of_lines(lines: DataFrame) -> DataFrame:
    """``line_id, source_file, fields`` of the valid lines only.

    The validity test runs once, as a filter that reaches the scan; the
    surviving lines are then decoded without testing them again.
    """
    return lines.withColumn("_text", strip_one_cr("line")).where(is_string_array("_text")).select(
        "line_id", "source_file", F.from_json("_text", "array<string>").alias("fields")
    )


def valid_edges(spark: SparkSession, tables_dir: str, table: str = "link_lines") -> DataFrame:
    """``line_id, src, dst`` of the valid link lines."""
    return valid_fields(spark, tables_dir, table).select(
        "line_id", F.get("fields", 0).alias("src"), F.get("fields", 1).alias("dst")
    )


def valid_docs(spark: SparkSession, tables_dir: str, table: str = "doc_lines") -> DataFrame:
    """``line_id, doc, text`` of the valid document lines."""
    return valid_fields(spark, tables_dir, table).select(
        "line_id", F.get("fields", 0).alias("doc"), F.get("fields", 1).alias("text")
    )


def job_folder(spark: SparkSession, job: str, out: str | None) -> str:
    """``out`` when given, else a fresh folder for this run under the output root."""
    return out or f"{output_root(spark)}/{job}/{run_id()}"


def stamped_base(spark: SparkSession, job: str, out: str | None) -> str:
    """Base path that a run stamp is appended to: ``<out or job folder>/OUT``."""
    return (out or f"{output_root(spark)}/{job}") + "/OUT"


def publish(lines: DataFrame, target: str, rejected: DataFrame | None = None) -> DataFrame:
    """Write a job's ``line`` rows as text to the new folder ``target`` and return them.

    The rows are computed once and stored; the text and the returned rows both come from
    there. ``rejected`` rows go to ``<target>_rejected``. An existing folder is an error
    before anything is computed.
    """
    spark = lines.sparkSession
    refuse_existing(spark, target, target + "_rejected")
    lines = stored(lines, "lines")
    write_lines(lines, target)
    if rejected is not None:
        rejected.write.mode("errorifexists").parquet(target + "_rejected")
    return lines
