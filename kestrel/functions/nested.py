"""Map and list helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_has_value(m, value) -> Column:
    """True when some entry of map ``m`` has exactly ``value``; keys are not tested."""
    v = value if isinstance(value, Column) else F.lit(value)
    return F.coalesce(F.array_contains(F.map_values(_col(m)), v), F.lit(False))


def sorted_map(m) -> Column:
    """The same map with its entries in key order (as a key-sorted store returns it)."""
    return F.map_from_entries(F.array_sort(F.map_entries(_col(m))))


def comparable(value, kind) -> Column:
    """A value of type ``kind`` that can be compared: maps become lists of entries in key order."""
    c = _col(value)
    if isinstance(kind, MapType):
        return F.array_sort(F.map_entries(c))
    if isinstance(kind, ArrayType):
        return F.transform(c, lambda x: comparable(x, kind.elementType))
    return c
