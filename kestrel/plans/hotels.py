"""Hotel catalog: a keyed table with map and list columns, fed by a write log.

``hotel_writes`` holds whole-row writes keyed by ``hotel_id``. The current
table keeps, per non-null key, the write with the latest ``written_at`` (ties:
highest ``write_id``); a redelivered write repeats the same row and changes
nothing, and a late write loses to a newer one. Writes without a key are set
aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.nested import comparable, map_has_value
from kestrel.operators.history import with_neighbour
from kestrel.operators.keyed import latest_by_key, lookup
from kestrel.scratch import stored
from kestrel.sinks.catalog import create_table, overwrite_table, upsert_partitions
from kestrel.sources.lines import read_table

HOTEL_SCHEMA = "hotel_id bigint, name string, address map<string,string>, rooms array<map<string,string>>"
KEY = ["hotel_id"]
ORDER = ["written_at", "write_id"]
COLUMNS = ["name", "address", "rooms"]
STORED_SCHEMA = HOTEL_SCHEMA + ", written_at timestamp, write_id bigint, part int"


def hotel_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hotel_writes")


def current_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hotel table after every write: one row per ``hotel_id``."""
    writes = hotel_writes(spark, tables_dir).where(F.col("hotel_id").isNotNull())
    return latest_by_key(writes, KEY, ORDER, COLUMNS)


def hotel_catalog_job(spark: SparkSession, tables_dir: str, database: str = "hotels") -> DataFrame:
    """Create ``<database>.hotels`` (replacing any old one), set keyless writes aside
    in ``<database>.rejected_writes`` and write the keyed hotel table."""
    writes = hotel_writes(spark, tables_dir)
    overwrite_table(writes.where(F.col("hotel_id").isNull()), f"{database}.rejected_writes")
    return create_table(spark, f"{database}.hotels", HOTEL_SCHEMA, current_hotels(spark, tables_dir))


def hotel_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n``: the number of hotels in the current table."""
    return current_hotels(spark, tables_dir).agg(F.count(F.lit(1)).alias("n"))


def hotels_by_address_value(spark: SparkSession, tables_dir: str, value: str = "Varnholm") -> DataFrame:
    """Current hotels whose address has some entry exactly equal to ``value``."""
    return current_hotels(spark, tables_dir).where(map_has_value("address", value)).select(
        "hotel_id", "name", "address", "rooms"
    )


def hotel_rooms_by_name(spark: SparkSession, tables_dir: str, name: str = "Hotel Velmora") -> DataFrame:
    """``hotel_id, name, rooms`` of current hotels named exactly ``name``."""
    return lookup(current_hotels(spark, tables_dir), {"name": name}, ["hotel_id", "name", "rooms"])


def hotel_rooms_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``hotel_id, pos, num, square``: one row per room with its 1-based list position."""
    return current_hotels(spark, tables_dir).select(
        "hotel_id", F.posexplode("rooms").alias("_pos", "_room")
    ).select(
        "hotel_id",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        F.col("_room")["num"].alias("num"),
        F.col("_room")["square"].alias("square"),
    )


def hotels_by_city_room_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``city, hotels, rooms`` per stored city value (nulls form one group)."""
    cur = current_hotels(spark, tables_dir)
    return cur.groupBy(F.col("address")["city"].alias("city")).agg(
        F.count(F.lit(1)).alias("hotels"),
        F.sum(F.coalesce(F.array_size("rooms"), F.lit(0))).cast("long").alias("rooms"),
    )


def keyed_writes(spark: SparkSession, tables_dir: str, rejected_table: str) -> DataFrame:
    """Each write once, however often it was delivered; writes without a key go to ``rejected_table``."""
    writes = hotel_writes(spark, tables_dir)
    overwrite_table(writes.where(F.col("hotel_id").isNull()), rejected_table)
    return writes.where(F.col("hotel_id").isNotNull()).dropDuplicates(["write_id"])


def hotel_history(writes: DataFrame) -> DataFrame:
    """Every write with the time it was in force: ``valid_from`` up to, not including, ``valid_to``.

    ``valid_to`` is null for a hotel's last write. Of writes at the same instant all but the last
    were in force for no time.
    """
    follows = with_neighbour(writes, "hotel_id", "written_at", "write_id", F.col("written_at"), "valid_to")
    return follows.select("write_id", *KEY, *COLUMNS, F.col("written_at").alias("valid_from"), "valid_to")


def hotel_history_job(spark: SparkSession, tables_dir: str, database: str = "hotel_history") -> DataFrame:
    """Write ``<database>.versions``, one row for each write with the time it was in force.

    ``kestrel.operators.history.as_of`` reads a past state of all hotels from it.
    """
    writes = keyed_writes(spark, tables_dir, f"{database}.rejected_writes")
    return overwrite_table(hotel_history(writes), f"{database}.versions")


def load_hotels(writes: DataFrame, table: str, parts: int) -> DataFrame:
    """Load writes into the stored hotel table; ``hotel_id, change, name, address, rooms`` of each hotel in them.

    ``change`` is ``new``, ``changed`` or ``same``. Hotels are dealt over ``parts`` partitions, and
    those without a write stay as they are.
    """
    rows = writes.withColumn("part", F.pmod(F.xxhash64("hotel_id"), F.lit(parts)).cast("int"))
    loaded = upsert_partitions(rows, table, "hotel_id", ORDER, "part")
    kinds = {c: loaded.schema["after"].dataType[c].dataType for c in COLUMNS}
    same = [comparable(F.col("before")[c], kinds[c]).eqNullSafe(comparable(F.col("after")[c], kinds[c])) for c in COLUMNS]
    change = F.when(F.col("before").isNull(), "new").when(same[0] & same[1] & same[2], "same").otherwise("changed")
    return loaded.select("hotel_id", change.alias("change"), *[F.col("after")[c].alias(c) for c in COLUMNS])


def hotel_monthly_load_job(
    spark: SparkSession, tables_dir: str, database: str = "hotel_loads", parts: int = 16
) -> DataFrame:
    """Load the write log month by month into ``<database>.hotels`` and report what each load did.

    Months are those of the write time in UTC. There is one load for each, however many writes it has.
    """
    writes = stored(keyed_writes(spark, tables_dir, f"{database}.rejected_writes"), "writes")
    create_table(spark, f"{database}.hotels", STORED_SCHEMA, partition_by=["part"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("written_at") / 86400).cast("int"))
    writes = writes.withColumn("month", F.trunc(day, "month"))
    report = None
    for (month,) in sorted(writes.select("month").distinct().collect()):
        load = load_hotels(writes.where(F.col("month") == F.lit(month)).drop("month"), f"{database}.hotels", parts)
        load = load.select(F.lit(month).alias("month"), "*")
        report = load if report is None else report.union(load)
    if report is None:
        report = writes.select("month", "hotel_id", F.lit("").alias("change"), *COLUMNS)
    return report
