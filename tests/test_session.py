"""The shared work folder and run folders come from the session's settings."""

from __future__ import annotations

import contextlib
import io

from zoneflow.session import materialize, new_run_dir, shared_dir


def test_run_folders_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a.startswith(root + "/zoneflow/job-") and b.startswith(root + "/zoneflow/job-") and a != b


def test_materialize_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice").where("id % 7 = 0")
    kept = materialize(df)
    assert sorted(kept.collect()) == sorted(df.collect())
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        kept.explain()
    assert "ExistingRDD" in out.getvalue() and "Filter" not in out.getvalue()
