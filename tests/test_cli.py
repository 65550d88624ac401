"""The command-line entry point lists and runs reports."""

from __future__ import annotations

from monsoon import __main__ as cli


def test_list_names_every_report(capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out
    for name in ("district_monthly_report", "nightly_reports", "seasonal_evapotranspiration"):
        assert name in listed
    assert "_district_report" not in listed


def test_runs_a_report(spark, sf_small, capsys):
    assert cli.main(["wettest_period", sf_small, "--show", "1"]) == 0
    assert "had the highest total precipitation of" in capsys.readouterr().out
