"""The command-line entry point lists the jobs and runs one."""

from __future__ import annotations

from siteledger.__main__ import jobs, main


def test_jobs_are_functions_of_a_session_and_a_folder():
    found = jobs()
    for name in ("calc_ledger", "daily_changelog", "refresh_all", "changelog_stream", "verify_export",
                 "extract_dictionaries"):
        assert name in found
    assert "run_daily_changelog" not in found


def test_runs_a_job(spark, tiny_dir, capsys):
    assert main(["latest_snapshot", tiny_dir]) == 0
    assert "latest_snapshot: 1 rows" in capsys.readouterr().out
