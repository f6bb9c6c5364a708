"""The command-line entry lists jobs and runs one to a Parquet output."""

import os
import tempfile

from orderlens.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "regional_revenue_sql:" in out and "full_refresh:" in out
    assert len(available_jobs()) >= 50


def test_runs_a_job_to_parquet(spark, small_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="orderlens-cli-"), "out")
    assert main(["regional_revenue_sql", small_dir, "--output", target]) == 0
    assert spark.read.parquet(target).columns == ["region", "total_revenue"]
