"""The table-set loader checks declared columns and keeps everything else."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import hospital, social
from cohortlens.sources import SchemaMismatch, TableSet, load_table_set
from cohortlens.sources.layout import EVENT_TIME, write_event_table


def test_sizes_cover_all_tables(spark, sf0001):
    sizes = {r.table_name: r.row_count for r in load_table_set(spark, sf0001).collect()}
    assert len(sizes) == 11 and sizes["tags"] == 500
    assert all(v > 0 for v in sizes.values())


def _write(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


def test_missing_and_mistyped_columns_fail_naming_them(spark, sf0001, scratch_dir):
    folder = str(scratch_dir / "loader_bad")
    tags = spark.read.parquet(f"{sf0001}/tags.parquet")
    _write(tags.drop("tag_name"), folder, "tags")
    _write(tags.withColumn("id", F.col("id").cast("int")).withColumnRenamed("id", "id"),
           folder + "_typed", "tags")
    with pytest.raises(SchemaMismatch, match="table tags: column tag_name is missing"):
        TableSet(spark, folder)["tags"]
    with pytest.raises(SchemaMismatch, match="table tags: column id is int"):
        TableSet(spark, folder + "_typed")["tags"]


def test_extra_columns_pass_through(spark, sf0001, scratch_dir):
    folder = str(scratch_dir / "loader_extra")
    tags = spark.read.parquet(f"{sf0001}/tags.parquet").withColumn("note", F.lit("x"))
    _write(tags, folder, "tags")
    loaded = TableSet(spark, folder)["tags"]
    assert "note" in loaded.columns and loaded.count() == tags.count()


def test_catalog_database(spark, sf0001):
    spark.sql("CREATE DATABASE IF NOT EXISTS loader_db")
    spark.read.parquet(f"{sf0001}/tags.parquet").write.mode("overwrite").saveAsTable(
        "loader_db.tags"
    )
    assert TableSet(spark, database="loader_db")["tags"].count() == 500


def test_collation_makes_text_comparisons_ignore_case(spark, odd_dir):
    exact = TableSet(spark, odd_dir)
    folded = TableSet(spark, odd_dir, collation="UTF8_LCASE")
    males_exact = exact["er_patients"].where(F.col("patient_gender") == "Male").count()
    males_folded = folded["er_patients"].where(F.col("patient_gender") == "Male").count()
    lower = exact["er_patients"].where(F.col("patient_gender") == "male").count()
    assert males_folded == males_exact + lower
    ratios = hospital.doctor_gender_ratio(folded["er_doctor"], folded["er_patients"])
    names = [r.doctor_name for r in ratios.collect()]
    assert len(names) == len({n.lower() for n in names})


def test_date_partitioned_events_prune_and_agree(spark, sf0001, scratch_dir):
    folder = scratch_dir / "by_date"
    plain = TableSet(spark, sf0001)
    for name in ("likes", "comments", "photos"):
        write_event_table(plain[name], str(folder / f"{name}.parquet"), EVENT_TIME[name])
    (folder / "users.parquet").write_bytes((Path(sf0001) / "users.parquet").read_bytes())
    dated = TableSet(spark, str(folder), event_dates=True)
    as_of = dt.datetime(2024, 6, 1)

    def run(t):
        return social.inactive_users(t["users"], t["photos"], t["likes"], t["comments"],
                                     as_of=as_of)

    assert sorted(run(dated).collect()) == sorted(run(plain).collect())
    plan = run(dated)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    recent = social.recent_hourly_engagement(dated["users"], dated["likes"], dated["comments"],
                                             as_of=as_of)
    expected = social.recent_hourly_engagement(plain["users"], plain["likes"], plain["comments"],
                                               as_of=as_of)
    assert sorted(recent.collect()) == sorted(expected.collect())
