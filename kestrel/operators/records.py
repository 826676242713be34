"""Tagged-record joins: two tables that arrive mixed in one file.

Each record is an array of strings; element 0 is its tag and element 1 its join
key, both compared as exact strings (``'01' != '1'``). Records with the parent
tag are parents; any other tag is a child.

Two parent rules exist:

* ``join_tagged`` -- each child joins the **last** parent of its key;
* ``join_tagged_flat`` -- every other record of a key (children and later
  parents alike) joins the **first** parent, as one flat array.

"First" and "last" follow an ordering column (the line id). The parent per key
is chosen with ``min_by``/``max_by`` aggregates, which combine map-side, so a
key holding a large share of the records costs one partial row per task. The
chosen parents are stored before the join: adaptive execution only splits the
children of a hot key when both sides come straight from a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.scratch import stored


def tagged_records(decoded_valid: DataFrame, fields_col: str = "fields") -> DataFrame:
    """Add ``tag`` and ``key`` (elements 0 and 1) to valid decoded records."""
    f = F.col(fields_col)
    return decoded_valid.withColumns({"tag": F.get(f, 0), "key": F.get(f, 1)})


def with_role(records: DataFrame, parent_tag: str) -> DataFrame:
    """Add ``role``: ``'parent'`` when the tag equals ``parent_tag`` exactly, else ``'child'``."""
    return records.withColumn(
        "role", F.when(F.col("tag") == F.lit(parent_tag), F.lit("parent")).otherwise(F.lit("child"))
    )


def split_tagged(records: DataFrame, parent_tag: str) -> tuple[DataFrame, DataFrame]:
    """``(parents, children)`` routed by tag."""
    is_parent = F.col("tag") == F.lit(parent_tag)
    return records.where(is_parent), records.where(~is_parent)


def _pick_parent(parents: DataFrame, order_col: str, last: bool) -> DataFrame:
    pick = F.max_by if last else F.min_by
    picked = parents.groupBy("key").agg(
        pick(F.struct(F.col(order_col).alias("line"), F.col("fields").alias("f")), F.col(order_col)).alias("_p")
    ).select("key", F.col("_p.line").alias("parent_line_id"), F.col("_p.f").alias("parent"))
    return stored(picked, "parents")


def join_tagged(records: DataFrame, parent_tag: str, order_col: str = "line_id") -> DataFrame:
    """``(child_line_id, key, parent, child)``: children joined to their key's last parent."""
    parents, children = split_tagged(records, parent_tag)
    last = _pick_parent(parents, order_col, last=True)
    return children.join(last, "key").select(
        F.col(order_col).alias("child_line_id"), "key", "parent", F.col("fields").alias("child")
    )


def join_tagged_flat(records: DataFrame, parent_tag: str, order_col: str = "line_id") -> DataFrame:
    """``(record_line_id, key, fields)``: every record of a key other than its first
    parent, as the first parent's fields followed by the record's fields."""
    parents, _ = split_tagged(records, parent_tag)
    first = _pick_parent(parents, order_col, last=False)
    return (
        records.join(first, "key")
        .where(F.col(order_col) != F.col("parent_line_id"))
        .select(
            F.col(order_col).alias("record_line_id"),
            "key",
            F.concat(F.col("parent"), F.col("fields")).alias("fields"),
        )
    )


def orphan_children(records: DataFrame, parent_tag: str) -> DataFrame:
    """Child records whose key has no parent record."""
    parents, children = split_tagged(records, parent_tag)
    return children.join(parents.select("key"), "key", "left_anti")


def duplicate_parents(records: DataFrame, parent_tag: str, order_col: str = "line_id") -> DataFrame:
    """``(key, n_parents, first_line_id, last_line_id)`` for keys with two or more parents."""
    parents, _ = split_tagged(records, parent_tag)
    return (
        parents.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n_parents"),
            F.min(order_col).alias("first_line_id"),
            F.max(order_col).alias("last_line_id"),
        )
        .where(F.col("n_parents") >= 2)
    )
