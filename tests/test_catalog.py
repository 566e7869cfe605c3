"""The job catalogue and the command line."""

from jobsight.__main__ import main


def test_cli_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "sector_status_report" in out and "tier_counts" in out


def test_cli_runs_a_job(spark, sf0001, capsys):
    assert main(["run", "status_share", sf0001, "--show", "5"]) == 0
    assert "status_jobStatus" in capsys.readouterr().out
