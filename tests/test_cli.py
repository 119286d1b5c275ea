"""The command-line runner lists every job and runs one."""

from __future__ import annotations

import os

from roadlake.__main__ import jobs, main


def test_every_listed_job_has_a_description():
    found = jobs()
    assert len(found) >= 80
    assert all(fn.__doc__ for fn in found.values())


def test_run_writes_the_result(spark, small, scratch):
    out = os.path.join(scratch, "latest")
    main(["run", "latest_conditions", "--base", small, "--out", out])
    assert spark.read.parquet(out).count() > 0
