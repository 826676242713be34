"""Text-line writers.

Results are written as one text line per row with ``DataFrame.write.text``
(the CSV writer would quote and trim values). Pair styles:

* ``tab``    -- ``key<TAB>value``
* ``tuple``  -- ``(key,value)``, unescaped
* ``colon``  -- ``key: value``

A run-stamped target keeps each run in its own ``<path>_yyyy-MM-dd.HH-mm-ss``
folder (UTC). Writers never overwrite: an existing folder is an error.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.render import colon_line, tab_line, tuple_line

_STYLES = {"tab": tab_line, "tuple": tuple_line, "colon": colon_line}


def run_stamped_path(path: str, at: _dt.datetime | None = None) -> str:
    """``<path>_yyyy-MM-dd.HH-mm-ss`` for the given (default: current) UTC time."""
    at = at or _dt.datetime.now(_dt.timezone.utc)
    if at.tzinfo is not None:
        at = at.astimezone(_dt.timezone.utc)
    return f"{path}_{at.strftime('%Y-%m-%d.%H-%M-%S')}"


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if one of the folders exists, before a job computes anything."""
    for path in paths:
        try:
            spark.read.text(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            raise FileExistsError(path)


def write_lines(
    df: DataFrame,
    path: str,
    line_col: str = "line",
    run_at: bool | _dt.datetime = False,
) -> str:
    """Write one line per row to a new folder and return the folder's path.

    Rows sorted with ``orderBy`` are range-partitioned, so the part files,
    taken in name order, follow the sort order.
    """
    target = path
    if run_at:
        target = run_stamped_path(path, None if run_at is True else run_at)
    out = df.select(F.col(line_col).alias("value"))
    out.write.mode("errorifexists").text(target)
    return target


def write_pairs(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    style: str = "tab",
    run_at: bool | _dt.datetime = False,
) -> str:
    """Write ``(key, value)`` rows in one of the pair styles."""
    try:
        render = _STYLES[style]
    except KeyError:
        raise ValueError(f"unknown style {style!r}; use one of {sorted(_STYLES)}") from None
    return write_lines(df.select(render(key, value).alias("line")), path, run_at=run_at)


def write_arrays(df: DataFrame, col: str, path: str, run_at: bool | _dt.datetime = False) -> str:
    """Write one compact JSON array per line, with no key."""
    return write_lines(df.select(F.to_json(col).alias("line")), path, run_at=run_at)
