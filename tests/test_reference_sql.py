"""Every job that has reference SQL returns the same rows as DuckDB running it.

Checked on the sf0.01 tables and on the small ``odd`` copy, whose rows add
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from kestrel.plans.reference_sql import REFERENCE_SQL
from kestrel.plans.registry import JOBS
from tests.compare import diff_summary, multiset
from tests.conftest import duckdb_over

CHECKED = sorted(n for n in REFERENCE_SQL if n in JOBS)
FOLDERS = ["sf0.01", "odd"]
_DUCK: dict[str, object] = {}


def duck_for(folder: str):
    if folder not in _DUCK:
        _DUCK[folder] = duckdb_over(folder)
    return _DUCK[folder]


def test_every_sql_has_a_job():
    assert set(REFERENCE_SQL) <= set(JOBS)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(name, folder, spark, data_root):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    df = JOBS[name](spark, path)
    got_rows = df.collect()
    rel = duck_for(path).sql(REFERENCE_SQL[name])
    want_rows = rel.fetchall()
    assert df.columns == rel.columns
    got, want = multiset(got_rows), multiset(want_rows)
    assert got == want, diff_summary(got, want)
