"""The command-line runner finds every job and runs one."""

import os

from epiframe.__main__ import main


def test_runner_writes_a_job_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "most_confirmed")
    assert main(["most_confirmed", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
