"""Results stay exact when one key holds a third of the rows and skew handling kicks in."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kestrel.operators import edges as E
from kestrel.operators import records as R
from kestrel.operators.components import connected_components
from kestrel.operators.keyed import latest_by_key

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skew_session(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_order_key_join(skew_session):
    spark = skew_session
    rows = [(i, "line_item", "hot", f"x{i}") for i in range(3000)]
    rows += [(10_000 + i, "line_item", f"k{i % 500}", f"y{i}") for i in range(6000)]
    rows += [(20_000, "order", "hot", "first"), (20_001, "order", "hot", "last")]
    rows += [(30_000 + i, "order", f"k{i}", f"o{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "line_id long, tag string, key string, p string").repartition(8)
    recs = R.tagged_records(df.select("line_id", F.array("tag", "key", "p").alias("fields")))
    pairs = R.join_tagged(recs, "order").collect()
    assert len(pairs) == 9000
    assert Counter(r.parent[2] for r in pairs if r.key == "hot") == Counter({"last": 3000})
    flat = R.join_tagged_flat(recs, "order").collect()
    assert sum(1 for r in flat if r.key == "hot") == 3001
    assert all(r.fields[2] == "first" for r in flat if r.key == "hot")


def test_hot_order_key_is_split(skew_session):
    spark = skew_session
    hot = F.when(F.col("id") % 6 > 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id")))
    tag = F.when(F.col("id") % 1000 == 1, "order").otherwise("line_item")
    text = F.sha2(F.col("id").cast("string"), 256)
    rows = spark.range(36_000).repartition(8).select(F.col("id").alias("line_id"), F.array(tag, hot, text).alias("fields"))
    recs = R.tagged_records(rows)
    for joined in (R.join_tagged(recs, "order"), R.join_tagged_flat(recs, "order"), R.orphan_children(recs, "order")):
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_hot_key_latest_write(skew_session):
    spark = skew_session
    rows = [(i, 1, f"v{i}") for i in range(5000)] + [(5000 + i, 2 + i % 100, f"w{i}") for i in range(10_000)]
    df = spark.createDataFrame(rows, "write_id long, hotel_id long, name string").repartition(8)
    got = {r.hotel_id: r.name for r in latest_by_key(df, ["hotel_id"], ["write_id"], ["name"]).collect()}
    assert got[1] == "v4999" and len(got) == 101


def test_hub_account_reciprocity(skew_session):
    spark = skew_session
    edges = [(f"u{i}", "hub") for i in range(4000)] + [("hub", f"u{i}") for i in range(0, 4000, 2)]
    edges += [(f"u{i}", f"u{i + 1}") for i in range(4000)]
    df = spark.createDataFrame(edges, "src string, dst string").repartition(8)
    one_way = Counter(map(tuple, E.one_way_edges(df).collect()))
    assert sum(n for (s, d), n in one_way.items() if d == "hub") == 2000
    acct = {r.account: r for r in E.account_reciprocity(df).collect()}
    assert (acct["hub"].n_in, acct["hub"].n_out, acct["hub"].n_out_returned) == (4000, 2000, 2000)
    labels = {r.vertex: r.component for r in connected_components(E.mutual_pairs(df)).collect()}
    assert set(labels.values()) == {"hub"} and len(labels) == 2001
