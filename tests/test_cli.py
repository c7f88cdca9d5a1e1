"""The command-line runner writes a job's result."""

import os

import pytest

from shopmetrics import jobs
from shopmetrics.__main__ import job_names, main
from tests.frames import _key, _norm


def test_cli_writes_job_output(spark, sf001, tmp_path):
    assert "monthly_churn" in job_names() and "read_export" not in job_names()
    out = str(tmp_path / "kpis")
    main(["daily_site_kpis", sf001, "--output", out])
    got = sorted((tuple(_norm(v) for v in r) for r in spark.read.parquet(out).collect()), key=_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in jobs.daily_site_kpis(spark, sf001).collect()), key=_key)
    assert got == expected
    assert os.path.exists(os.path.join(out, "_SUCCESS"))


def test_cli_takes_a_reporting_date(spark, sf001, tmp_path):
    out = str(tmp_path / "churn")
    main(["monthly_churn", sf001, "--output", out, "--as-of", "2025-12-01"])
    months = [r.current_month for r in spark.read.parquet(out).collect()]
    # The report looks back a year from its date.
    assert min(months) < min(r.current_month for r in jobs.monthly_churn(spark, sf001).collect())
    with pytest.raises(SystemExit):
        main(["daily_site_kpis", sf001, "--as-of", "2025-12-01"])


def test_cli_reports_over_a_stored_star(spark, sf001, tmp_path):
    star, out = str(tmp_path / "star"), str(tmp_path / "churn")
    jobs.build_star_schema(spark, sf001, star)
    main(["monthly_churn", star, "--output", out])
    assert spark.read.parquet(out).count() > 0
    assert sorted(spark.read.parquet(out).collect()) == sorted(jobs.monthly_churn(spark, sf001).collect())
