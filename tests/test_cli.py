"""The command-line entry runs a named job and prints its rows."""

from __future__ import annotations

import pytest

from kestrel.__main__ import main


def test_cli_runs_a_job(spark, sf001, capsys):
    main(["lone_link_pairs", sf001, "--show", "3"])
    out = capsys.readouterr().out
    assert "|a" in out and "only showing top 3 rows" in out


def test_cli_rejects_unknown_jobs(sf001):
    with pytest.raises(SystemExit):
        main(["no_such_job", sf001])
