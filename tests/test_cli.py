"""The command-line entry point."""

from __future__ import annotations

import os

from starlane.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == job_names()
    assert {"arrival_summary", "build_warehouse", "value_counts"} <= set(names)


def test_runs_a_job_into_a_folder(spark, small_dir, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["arrival_summary", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert os.path.isdir(out)
