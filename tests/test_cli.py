"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

import json

import pytest
from zoneflow.__main__ import available_jobs, main
from zoneflow.jobs import books
from zoneflow.jobs.stages import MissingStageError


def test_cli_writes_job_output(spark, sf001, tmp_path):
    out = str(tmp_path / "pick")
    assert "weekly_pick" in available_jobs() and "quality_gate" in available_jobs()
    assert main(["quality_gate", sf001, "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert sorted(r.table_name for r in rows) == ["artists", "songplays", "songs", "time", "users"]


def test_weekly_stages_meet_in_named_tables(spark, sf001, tmp_path):
    def run(stage):
        out = str(tmp_path / stage)
        assert main([stage, sf001, "--database", "weekly_cli", "--root", str(tmp_path / "root"), "--output", out]) == 0
        return tuple(spark.read.parquet(out).first())

    for stage in ("clean", "curate", "pick"):
        with pytest.raises(MissingStageError):
            run(stage)
    assert not spark.catalog.listTables("weekly_cli")
    done = [run(stage) for stage in ("unpack", "ingest", "clean", "curate", "pick")]
    assert [run(stage) for stage in ("unpack", "ingest", "clean", "curate", "pick")] == done
    picked = [r.isbn10 for r in books.weekly_pick(spark, sf001).collect()]
    assert done[-1][1:] == (len(picked), picked[0] if picked else None)


def test_stages_need_a_database(capsys):
    with pytest.raises(SystemExit):
        main(["ingest", "somewhere"])
    assert "--database" in capsys.readouterr().err
