"""Results follow the source files: new rows, replaced tables and unrelated columns."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import hospital, jobs, social
from cohortlens.sources import SchemaMismatch, TableSet
from cohortlens.sources.schemas import TABLE_NAMES


@pytest.fixture
def folder(odd_dir, tmp_path):
    """A copy of the small tables as folders, to which files can be added."""
    for name in TABLE_NAMES:
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(Path(odd_dir) / f"{name}.parquet", tmp_path / f"{name}.parquet" / "part-0.parquet")
    return str(tmp_path)


def grow(folder, name):
    part = Path(folder) / f"{name}.parquet"
    shutil.copy(part / "part-0.parquet", part / "part-1.parquet")


def test_rewrites_and_jobs_see_new_rows(spark, folder):
    runs = {"er_patients": hospital.adjust_satisfaction_from, "user_interactions": social.rename_engagement_type_from}
    before = {name: run(spark, folder).count() for name, run in runs.items()}
    old = {r.report: r.location for r in jobs.hospital_reports_job(spark, folder).collect()}
    for name, run in runs.items():
        grow(folder, name)
        assert run(spark, folder).count() == 2 * before[name]
        assert run(spark, folder).count() == 2 * before[name]
    new = {r.report: (r.location, r.row_count) for r in jobs.hospital_reports_job(spark, folder).collect()}
    assert all(new[k][0] != old[k] for k in old)
    assert new["adjust_satisfaction"][1] == 2 * before["er_patients"]
    assert {r.report: r.location for r in jobs.hospital_reports_job(spark, folder).collect()} == {k: v[0] for k, v in new.items()}


def test_replaced_table_is_checked_again(spark, folder):
    tags = TableSet(spark, folder)["tags"]
    rows = spark.createDataFrame(tags.collect(), tags.schema)
    target = f"{folder}/tags.parquet"
    rows.withColumn("note", F.lit("x")).write.mode("overwrite").parquet(target)
    assert "note" in TableSet(spark, folder)["tags"].columns
    rows.drop("tag_name").write.mode("overwrite").parquet(target)
    with pytest.raises(SchemaMismatch):
        TableSet(spark, folder)["tags"]


def test_unrelated_event_date_column_changes_nothing(spark, odd_dir):
    t = TableSet(spark, odd_dir)
    tables = [t[n] for n in ("users", "photos", "likes", "comments")]
    loaded = [tables[0], *[df.withColumn("event_date", F.lit(dt.date(2000, 1, 1))) for df in tables[1:]]]
    as_of = dt.datetime(2024, 6, 1)
    assert sorted(social.inactive_users(*loaded, as_of=as_of).collect()) == sorted(social.inactive_users(*tables, as_of=as_of).collect())


def test_counts_beyond_bigint(spark):
    big = 4_000_000_000
    counts = spark.createDataFrame(
        [(1, big, big, big, 1), (2, 5, 5, 5, 1)], "photo_id long, like_count long, liker_rows long, comment_count long, tag_rows long"
    )
    tags = spark.createDataFrame([(7, "low"), (8, "high")], "id long, tag_name string")
    pairs = spark.createDataFrame([(1, 8), (2, 7)], "photo_id long, tag_id long")
    top = social.top_tags_by_usage(tags, pairs, None, None, counts=counts).collect()
    assert [(r.tag_id, r.usage_count) for r in top] == [(8, 2**63 - 1), (7, 25)]
