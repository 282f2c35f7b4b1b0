"""The command line runs analyses and jobs by name."""

from __future__ import annotations

from cohortlens.__main__ import analyses, main


def test_every_runner_is_listed():
    names = analyses()
    assert {"top_revenue_doctors", "campaign_kpis", "load_table_set", "mutual_follows",
            "streaming_photo_engagement_counts"} <= set(names)


def test_run_writes_parquet(spark, sf0001, scratch_dir):
    out = scratch_dir / "cli_top"
    assert main(["run", "top_revenue_doctors", "--data", sf0001, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 5


def test_job_runs(spark, odd_dir, capsys):
    assert main(["job", "hospital", "--data", odd_dir]) == 0
    assert "adjust_satisfaction" in capsys.readouterr().out
