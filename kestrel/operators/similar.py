"""Texts that are equal or one typing error apart, found by joins on equal keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.scratch import stored


def one_edit_pairs(texts: DataFrame, group: str, text: str) -> DataFrame:
    """``(group, text_a, text_b)``: different texts of a group that one inserted, deleted or replaced character tells apart.

    ``texts`` holds each text once a group, without nulls. Two texts differ by a replaced character
    if they are equal without the character at one place, and by an inserted one if the longer is
    equal to the shorter without one character. So a text meets only those it belongs with, also in a
    group that holds a large share of all texts. Keys are hashes; what they find is checked.
    """
    t = F.col(text)
    places = F.when(F.length(t) > 0, F.sequence(F.lit(0), F.length(t) - 1)).otherwise(F.array().cast("array<int>"))

    def without(i):
        return F.concat(F.substring(t, F.lit(1), i), F.substring(t, i + 2, F.length(t)))

    replaced = F.transform(places, lambda i: F.xxhash64(i, without(i)))
    shorter = F.array_distinct(F.transform(places, lambda i: F.xxhash64(without(i))))
    sides = texts.select(group, t.alias("t"), replaced.alias("replaced"), shorter.alias("shorter"))
    sides = stored(sides, "text_keys")

    def side(keys, name: str) -> DataFrame:
        return sides.select(group, F.col("t").alias(name), F.explode(keys).alias("key"))

    same_length = side("replaced", "text_a").join(side("replaced", "text_b"), [group, "key"]).where("text_a < text_b")
    whole = sides.select(group, F.col("t").alias("text_a"), F.xxhash64("t").alias("key"))
    longer = whole.join(side("shorter", "text_b"), [group, "key"])
    found = same_length.unionByName(longer).select(group, "text_a", "text_b")
    return found.where(F.levenshtein("text_a", "text_b", 1) == 1)
