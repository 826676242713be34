"""Exact deduplication that stays even when one text makes up much of the corpus.

Texts are equal when they are the same after ASCII white space is deleted. Three
rounds of combining find one winner per text: within each map task, within salted
shares of a text's copies, and over the shares. Each round groups by the whole
content beside its digest, so equal digests alone never join two texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table, text_or_empty
from kestrel.scratch import stored

_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_ID_SPAN = "cast(36893488147419103232 as decimal(20,0))"  # 2^65
_ID_SHIFT = "cast(9223372036854775808 as decimal(19,0))"  # 2^63
_NULL_ID = "cast(18446744073709551616 as decimal(20,0))"  # 2^64


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
    salts: int = 64,
    digest: Callable[[Column], Column] = _sha256,
) -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and the document that stays.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and the
    columns named in ``carry``. Of equal texts the one with the most code points stays,
    then the smallest id; ids are integers. Null counts as the empty text; a null id
    loses every tie. Rows that repeat the id and text that stay are all marked as kept.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.struct(*carry).alias("carried") if carry else F.lit(None).alias("carried"),
        text_or_empty(text_col).alias("raw"),
    ).select("doc_id", "carried", F.length("raw").alias("n"), F.regexp_replace("raw", _WHITE_SPACE, "").alias("content"))
    texts = texts.withColumn("digest", digest(F.col("content")))
    # Length and id packed into one number, so that the smallest number is the winner and
    # the aggregation needs no sort: long texts first, then small ids, null ids last.
    order = F.expr(
        f"cast(2147483647 - n as decimal(10,0)) * {_ID_SPAN}"
        f" + coalesce(cast(doc_id as decimal(19,0)) + {_ID_SHIFT}, {_NULL_ID})"
    )
    salt = F.pmod(F.xxhash64("doc_id", "n"), F.lit(salts))
    shares = texts.groupBy("digest", "content", salt.alias("salt")).agg(F.count("*").alias("size"), F.min(order).alias("first"))
    groups = shares.groupBy("digest", "content").agg(F.sum("size").alias("group_size"), F.min("first").alias("first"))
    keep_id = F.expr(f"try_cast(first % {_ID_SPAN} - {_ID_SHIFT} as bigint)")
    groups = groups.withColumn("keep_id", F.expr(f"try_cast(first % {_ID_SPAN} - {_ID_SHIFT} as bigint)")).drop("first")
    winners = stored(groups.drop("content"), "winners")
    rows = texts.withColumn("text_sha256", F.sha2("content", 256)).drop("n")

    clashes = winners.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest")
    if clashes.isEmpty():  # every digest stands for one content, so it can stand in for it
        found = rows.drop("content").join(winners, "digest")
    else:
        by_content = groups.join(clashes, "digest", "left_semi")
        found = rows.drop("content").join(winners.join(clashes, "digest", "left_anti"), "digest").unionByName(
            rows.join(by_content, ["digest", "content"]).drop("content")
        )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256", *[F.col("carried")[c].alias(c) for c in carry])


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
