"""Rewritten tables and stored results: written once, whole or not at all, and the source stays."""

from __future__ import annotations

from cohortlens.plans import hospital
from cohortlens.sources.workspace import written_once


def test_bonus_is_applied_once_per_source(spark, sf0001):
    original = spark.read.parquet(f"{sf0001}/er_patients.parquet")
    before = sorted(original.collect(), key=repr)
    path = hospital.write_adjusted_satisfaction(spark, sf0001)
    assert hospital.write_adjusted_satisfaction(spark, sf0001) == path  # as after a restart
    expected = hospital.adjust_satisfaction(original)
    assert sorted(spark.read.parquet(path).collect(), key=repr) == sorted(expected.collect(), key=repr)
    assert sorted(spark.read.parquet(f"{sf0001}/er_patients.parquet").collect(), key=repr) == before
    assert hospital.write_adjusted_satisfaction(spark, sf0001, bonus=3) != path
    # Applied on purpose to its own result, it adds the bonus again.
    twice = hospital.adjust_satisfaction(spark.read.parquet(path))
    assert sorted(twice.collect(), key=repr) == sorted(hospital.adjust_satisfaction(expected).collect(), key=repr)


def test_what_a_stopped_run_left_is_passed_over(spark, scratch_dir):
    folder = scratch_dir / "stopped"
    (folder / "0").mkdir(parents=True)  # a write that never ended
    path = written_once(spark, str(folder), lambda: spark.range(5))
    assert path == f"{folder}/1" and spark.read.parquet(path).count() == 5
    assert written_once(spark, str(folder), lambda: spark.range(7)) == path
    assert spark.read.parquet(path).count() == 5
