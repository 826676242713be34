"""Sales and deliveries from mixed order and line-item records, as typed tables.

``record_lines`` holds both kinds of record as JSON arrays of strings. A line is routed once, by
its tag, its width and whether its dates and amounts are real: to the orders, to the items, or to
the rejected lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.times import real_date
from kestrel.operators.keyed import latest_by_key
from kestrel.plans.common import decoded
from kestrel.scratch import stored
from kestrel.sinks.catalog import overwrite_table
from kestrel.sources.lines import name_fields

ORDER = ["tag", "order_key", "customer", "status", "total_price", "order_date", "priority", "clerk", "ship_priority", "comment"]
ITEM = [
    "tag", "order_key", "part", "supplier", "line_number", "quantity", "price", "discount", "tax", "return_flag",
    "line_status", "ship_date", "commit_date", "receipt_date", "instructions", "ship_mode", "comment",
]
_AMOUNT = r"\A[0-9]{1,12}(?:\.[0-9]{1,2})?\z"


def _is(tag: str, names: list[str]) -> Column:
    return F.col("valid") & (F.size("fields") == len(names)) & (F.get("fields", 0) == tag)


def _field(name: str, names: list[str]) -> Column:
    return F.get("fields", names.index(name))


def routed_records(lines: DataFrame) -> DataFrame:
    """Decoded lines with ``kind``: ``order``, ``item`` or ``rejected``."""
    order = _is("order", ORDER) & real_date(_field("order_date", ORDER)).isNotNull()
    amounts = _field("price", ITEM).rlike(_AMOUNT) & _field("discount", ITEM).rlike(_AMOUNT)
    kind = F.when(order, "order").when(_is("line_item", ITEM) & amounts, "item").otherwise("rejected")
    return lines.withColumn("kind", kind)


def sales_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``month, n_orders, n_items, revenue`` of typed orders, one row a key, and typed items.

    Items are summed by order first, so an order with very many items costs one row a task.
    """
    revenue = F.sum(F.col("price") * (1 - F.col("discount")))
    sums = items.groupBy("order_key").agg(F.count("*").alias("n"), revenue.alias("revenue"))
    return (
        orders.join(sums, "order_key", "left")
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_orders"),
            F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("n_items"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        )
    )


def monthly_sales_job(spark: SparkSession, tables_dir: str, database: str = "sales") -> DataFrame:
    """Load ``<database>.orders`` and ``<database>.items`` and report sales by order month.

    Of orders with the same key the last line counts. All other lines go to
    ``<database>.rejected_lines`` with where they came from.
    """
    routed = stored(routed_records(decoded(spark, tables_dir, "record_lines")), "routed_records")
    overwrite_table(routed.where("kind = 'rejected'").select("line_id", "source_file", "line"), f"{database}.rejected_lines")
    orders = name_fields(routed.where("kind = 'order'"), ORDER).withColumn("order_date", real_date("order_date"))
    orders = overwrite_table(latest_by_key(orders, ["order_key"], ["line_id"], ORDER[2:]), f"{database}.orders")
    items = name_fields(routed.where("kind = 'item'"), ITEM)
    items = items.withColumns({c: F.col(c).cast("decimal(14,2)") for c in ("price", "discount")})
    items = overwrite_table(items.select("line_id", *ITEM[1:]), f"{database}.items")
    return sales_by_month(orders, items)


def supplier_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``supplier, n_orders, n_late, n_sole``: how often each delivers late, and alone holds up an order.

    A supplier is late in an order with an item received after its commit date. ``n_sole`` counts
    orders of two or more suppliers in which it is the only late one.
    """
    lines = decoded(spark, tables_dir, "record_lines").where(_is("line_item", ITEM))
    promised, received = (real_date(_field(c, ITEM)) for c in ("commit_date", "receipt_date"))
    late = F.max(received > promised).alias("late")
    parts = lines.where(promised.isNotNull() & received.isNotNull()).groupBy(
        _field("order_key", ITEM).alias("order_key"), _field("supplier", ITEM).alias("supplier")
    )
    parts = stored(parts.agg(late), "order_suppliers")
    orders = parts.groupBy("order_key").agg(
        F.count("*").alias("n"), F.count_if("late").alias("n_late"), F.min(F.when(F.col("late"), F.col("supplier"))).alias("supplier")
    )
    sole = orders.where("n > 1 and n_late = 1").groupBy("supplier").agg(F.count("*").alias("n_sole"))
    totals = parts.groupBy("supplier").agg(F.count("*").alias("n_orders"), F.count_if("late").alias("n_late"))
    return totals.join(sole, "supplier", "left").withColumn("n_sole", F.coalesce("n_sole", F.lit(0).cast("long")))
