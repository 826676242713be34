"""Tagged-record jobs over ``record_lines``: orders and line items mixed in one file.

Records are JSON arrays of strings; element 0 is the tag and element 1 the order
key, both exact strings. A record tagged exactly ``order`` is a parent; any other
tag (``line_item``, ``refund``, ``Order`` ...) is a child. Record widths are
never checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.render import encode_records, tab_line, tuple_line
from kestrel.operators import records as R
from kestrel.plans.common import decoded, job_folder, publish, stamped_base, valid_fields
from kestrel.sinks.catalog import overwrite_table
from kestrel.sinks.text import run_stamped_path
from kestrel.sources.lines import quarantine

RECORD_TABLE = "record_lines"
PARENT_TAG = "order"


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, fields, tag, key`` of every valid record."""
    return R.tagged_records(valid_fields(spark, tables_dir, RECORD_TABLE).select("line_id", "fields"))


def decode_record_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record line as ``line_id, fields, valid`` (fields null when invalid)."""
    return decoded(spark, tables_dir, RECORD_TABLE).select("line_id", "fields", "valid")


def quarantine_record_lines(
    spark: SparkSession, tables_dir: str, table: str = "orders.rejected_lines"
) -> DataFrame:
    """Write the invalid record lines, as stored, to their own table."""
    return overwrite_table(quarantine(decoded(spark, tables_dir, RECORD_TABLE)), table)


def tagged_record_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, tag, key, role``: each valid record routed to the parent or child side."""
    return R.with_role(records(spark, tables_dir), PARENT_TAG).select("line_id", "tag", "key", "role")


def order_line_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``child_line_id, key, parent, child``: children joined to their key's last order."""
    return R.join_tagged(records(spark, tables_dir), PARENT_TAG)


def order_line_flat_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``record_line_id, key, fields``: every other record joined to its key's first order."""
    return R.join_tagged_flat(records(spark, tables_dir), PARENT_TAG)


def orphan_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, tag, key`` of child records whose key has no order record."""
    return R.orphan_children(records(spark, tables_dir), PARENT_TAG).select("line_id", "tag", "key")


def duplicate_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, n_parents, first_line_id, last_line_id`` of keys with several order records."""
    return R.duplicate_parents(records(spark, tables_dir), PARENT_TAG)


def _rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine(decoded(spark, tables_dir, RECORD_TABLE))


def order_lines_join_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write ``key<TAB>[parent][child]`` lines to a run-stamped ``OUT_<UTC time>`` folder."""
    target = run_stamped_path(stamped_base(spark, "order_lines_join_job", out))
    pairs = order_line_pairs(spark, tables_dir)
    lines = pairs.select(tab_line("key", encode_records("parent", "child")).alias("line"))
    return publish(lines, target, _rejected(spark, tables_dir))


def order_lines_join_tuple_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write ``(key,[parent][child])`` lines to a run-stamped ``OUT_<UTC time>`` folder."""
    target = run_stamped_path(stamped_base(spark, "order_lines_join_tuple_job", out))
    pairs = order_line_pairs(spark, tables_dir)
    lines = pairs.select(tuple_line("key", encode_records("parent", "child")).alias("line"))
    return publish(lines, target, _rejected(spark, tables_dir))


def order_lines_flat_join_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write one flat JSON array (first order's fields, then the record's) per line."""
    target = job_folder(spark, "order_lines_flat_join_job", out)
    lines = order_line_flat_pairs(spark, tables_dir).select(F.to_json("fields").alias("line"))
    return publish(lines, target, _rejected(spark, tables_dir))
