"""The command-line runner lists the jobs and runs one with typed parameters."""

from __future__ import annotations

from vaxatlas.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out
    assert "strong_greatest" in listed and "county_report" in listed
    assert not any(line.startswith("model ") for line in listed.splitlines())


def test_runs_a_job_with_typed_parameters(spark, small, capsys):
    assert "top_k" in available_jobs()
    main(["top_k", small, "--arg", "k=3", "--rows", "5"])
    shown = capsys.readouterr().out
    table_rows = [line for line in shown.splitlines() if line.startswith("|")]
    assert len(table_rows) == 1 + 3
