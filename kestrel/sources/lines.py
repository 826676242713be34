"""Raw line sources.

Raw inputs arrive as lines: either plain text files (``read_lines``) or tables
of ``(line_id, source_file, line)`` rows that keep where each line came from
(``read_line_table``). ``decode_lines`` turns each line into a validity flag and
the decoded array of strings, in one projection so the JSON text is parsed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import table_path
from kestrel.functions.json_lines import decode_string_array, is_string_array, strip_one_cr


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw line table: ``line_id bigint, source_file string, line string``."""
    return read_table(spark, tables_dir, name).select("line_id", "source_file", "line")


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Lines of a text file or folder as ``line string``.

    LF and CRLF files are both read, with or without a final newline. With the
    default separator handling a lone CR also ends a line; pass ``line_sep='\\n'``
    to split only at LF.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path).withColumnRenamed("value", "line")


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files as a raw line table: ``line_id bigint, source_file string, line string``.

    Lines are split at LF only, so lines of CRLF files keep their trailing CR,
    as in a line table. ``source_file`` is the file's path and ``line_id`` a
    unique id per line that increases along each file.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("line"),
    )


def decode_lines(df: DataFrame, line_col: str = "line", on_error: str = "null") -> DataFrame:
    """Add ``valid boolean`` and ``fields array<string>`` (null when invalid).

    ``on_error='fail'`` raises on the first invalid line instead.
    """
    text = strip_one_cr(line_col)
    out = df.withColumn("_text", text).withColumns(
        {"valid": is_string_array("_text"), "fields": decode_string_array("_text")}
    ).drop("_text")
    if on_error == "fail":
        out = out.withColumn(
            "fields",
            F.when(F.col("valid"), F.col("fields")).otherwise(
                F.raise_error(F.concat(F.lit("invalid line: "), F.col(line_col)))
            ),
        )
    elif on_error != "null":
        raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")
    return out


def name_fields(df: DataFrame, names: Sequence[str], fields_col: str = "fields") -> DataFrame:
    """Array positions as named columns; a missing position gives null."""
    return df.withColumns({n: F.get(F.col(fields_col), i) for i, n in enumerate(names)})


def valid_records(decoded: DataFrame) -> DataFrame:
    """Only the valid lines of a decoded line table."""
    return decoded.where(F.col("valid"))


def quarantine(raw_decoded: DataFrame) -> DataFrame:
    """The invalid lines exactly as stored, with where they came from."""
    return raw_decoded.where(~F.col("valid")).select("line_id", "source_file", "line")
