"""Batch jobs by name, for the command line and for tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kestrel.plans import hotels, library, links, monitoring, records, sales, text

Job = Callable[[SparkSession, str], DataFrame]


def _jobs(module) -> dict[str, Job]:
    """The public functions of a module that need no more than a session and a folder of tables."""
    found = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        if function.__module__ == module.__name__ and not name.startswith("_"):
            parameters = list(inspect.signature(function).parameters.values())
            if [p.name for p in parameters[:2]] == ["spark", "tables_dir"] and all(
                p.default is not p.empty for p in parameters[2:]
            ):
                found[name] = function
    return found


JOBS: dict[str, Job] = {}
for _module in (links, records, sales, text, monitoring, hotels, library):
    JOBS.update(_jobs(_module))
