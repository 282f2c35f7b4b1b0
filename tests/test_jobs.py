"""Report jobs write every result once per source and resume after a stop."""

from __future__ import annotations

from cohortlens.plans import campaigns, hospital, jobs, social
from cohortlens.sources import TableSet


def test_hospital_job_writes_each_report_and_resumes(spark, odd_dir):
    first = {r.report: r for r in jobs.hospital_reports_job(spark, odd_dir).collect()}
    assert set(first) == set(jobs.HOSPITAL_REPORTS) | {"adjust_satisfaction"}
    # A rerun over the same source writes nothing new and applies the bonus no second time.
    again = {r.report: r for r in jobs.hospital_reports_job(spark, odd_dir).collect()}
    assert {k: (v.location, v.row_count) for k, v in again.items()} == {
        k: (v.location, v.row_count) for k, v in first.items()
    }
    tables = jobs.JobInputs(TableSet(spark, odd_dir), {})
    direct = jobs.HOSPITAL_REPORTS["doctor_gender_ratio"](tables)
    written = spark.read.parquet(first["doctor_gender_ratio"].location)
    assert sorted(written.collect()) == sorted(direct.collect())


def test_social_jobs_cover_all_reports(spark, odd_dir):
    objective = {r.report for r in jobs.social_objective_reports_job(spark, odd_dir).collect()}
    assert objective == set(jobs.SOCIAL_OBJECTIVE_REPORTS) and len(objective) == 13
    subjective = {r.report: r for r in
                  jobs.social_subjective_reports_job(spark, odd_dir).collect()}
    assert set(subjective) == set(jobs.SOCIAL_SUBJECTIVE_REPORTS) | {"rename_engagement_type"}
    renamed = spark.read.parquet(subjective["rename_engagement_type"].location)
    assert renamed.where("engagement_type = 'Like'").count() == 0


def test_reports_with_shared_counts_equal_standalone_analyses(spark, odd_dir):
    written = {}
    for job in (jobs.social_objective_reports_job, jobs.social_subjective_reports_job):
        written.update({r.report: r.location for r in job(spark, odd_dir).collect()})
    names = set(jobs.SOCIAL_OBJECTIVE_REPORTS) | set(jobs.SOCIAL_SUBJECTIVE_REPORTS)
    for name in sorted(names):
        standalone = getattr(social, f"{name}_from", None) or getattr(campaigns, f"{name}_from")
        expected = standalone(spark, odd_dir)
        got = spark.read.parquet(written[name])
        assert got.columns == expected.columns, name
        assert sorted(got.collect(), key=repr) == sorted(expected.collect(), key=repr), name


def test_dashboard_job_equals_standalone_analyses_and_resumes(spark, odd_dir):
    first = {r.report: r for r in jobs.dashboard_reports_job(spark, odd_dir).collect()}
    assert set(first) == set(jobs.DASHBOARD_REPORTS)
    again = {r.report: r for r in jobs.dashboard_reports_job(spark, odd_dir).collect()}
    assert {k: v.location for k, v in again.items()} == {
        k: v.location for k, v in first.items()
    }
    for name, row in sorted(first.items()):
        standalone = next(getattr(m, f"{name}_from") for m in (hospital, social, campaigns)
                          if hasattr(m, f"{name}_from"))
        expected = standalone(spark, odd_dir)
        got = spark.read.parquet(row.location)
        assert got.columns == expected.columns, name
        assert sorted(got.collect(), key=repr) == sorted(expected.collect(), key=repr), name


def test_shared_intermediate_is_written_once_and_reused(spark, odd_dir, scratch_dir):
    built = []

    def counts(tables):
        built.append(1)
        return social.photo_counts(tables["likes"], tables["comments"], tables["photo_tags"])

    root = str(scratch_dir / "shared_inputs")
    key = {"source": odd_dir}
    first = jobs.JobInputs(TableSet(spark, odd_dir), {"photo_counts": counts}, root, key)
    rows = sorted(first["photo_counts"].collect())
    assert first["photo_counts"].inputFiles() and len(built) == 1
    # A later run over the same source reads the committed files instead of rebuilding them.
    second = jobs.JobInputs(TableSet(spark, odd_dir), {"photo_counts": counts}, root, key)
    assert sorted(second["photo_counts"].collect()) == rows and len(built) == 1
    assert second["photo_counts"].inputFiles() == first["photo_counts"].inputFiles()
