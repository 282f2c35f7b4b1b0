"""Quarantined rows, cleaned tables and jobs on catalog databases, against plain Python."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter, defaultdict

import pytest

from cohortlens.__main__ import main
from cohortlens.plans import data_quality, databases, hospital, social
from cohortlens.sources import TABLE_NAMES, TableSet


def counted(rows) -> Counter:
    return Counter(map(tuple, rows))


def test_rows_with_dangling_references_are_set_aside(spark, odd_dir, scratch_dir):
    tables, out = TableSet(spark, odd_dir), str(scratch_dir / "quarantine")
    report = data_quality.dangling_references_job(spark, odd_dir, out).collect()
    assert len(report) == 11 and any(r.dangling_rows for r in report)
    for name in {r.table_name for r in report}:
        rows, lost = tables[name].collect(), []
        for _, column, parent, key in (r for r in data_quality.REFERENCES if r[0] == name):
            known = {r[key] for r in tables[parent].select(key).collect()}
            lost.append([r[column] is not None and r[column] not in known for r in rows])
        expected = counted(r for r, *marks in zip(rows, *lost) if any(marks))
        written = spark.read.parquet(f"{out}/{name}")
        assert written.columns == tables[name].columns and counted(written.collect()) == expected


def test_empty_tables_are_reported(spark, odd_dir):
    tables = {name: df.limit(0) for name, df in TableSet(spark, odd_dir).tables().items()}
    report = data_quality.dangling_references(data_quality.referred_values(tables)).collect()
    assert len(report) == 11 and {tuple(r)[2:] for r in report} == {(0, 0, 0, 0)}


def test_hospital_tables_get_one_spelling(spark, odd_dir, scratch_dir):
    out = str(scratch_dir / "cleaned")
    report = data_quality.clean_hospital_tables_job(spark, odd_dir, out).collect()
    rows = {name: TableSet(spark, odd_dir)[name].collect() for name in data_quality.SPELLED}
    small = str.maketrans(data_quality.CAPITALS, data_quality.SMALL, " .")
    total = defaultdict(Counter)
    for name, columns in data_quality.SPELLED.items():
        for column in columns:
            total[column].update(r[column] for r in rows[name] if r[column] is not None)
    clean = {}
    for column, counts in total.items():
        forms = defaultdict(list)
        for value, n in counts.items():
            forms[value.translate(small)].append((-n, value))
        clean.update({(column, v): min(same)[1].strip(" ") for same in forms.values() for _, v in same})
    expected = set()
    for name, columns in data_quality.SPELLED.items():
        for column in columns:
            stored, once = Counter(r[column] for r in rows[name]), Counter(r[column] for r in set(rows[name]))
            expected |= {(name, column, v, clean[column, v], stored[v], once[v]) for v in stored if v is not None}
        table, repeats = spark.read.parquet(f"{out}/{name}"), spark.read.parquet(f"{out}/{name}_repeats")
        assert table.columns == repeats.columns == list(rows[name][0].__fields__)
        spelled = lambda r: tuple(clean.get((c, v), v) if c in columns else v for c, v in r.asDict().items())
        assert counted(table.collect()) == Counter(spelled(r) for r in set(rows[name]))
        assert counted(repeats.collect()) == counted(rows[name]) - counted(set(rows[name]))
    assert {tuple(r) for r in report} == expected and len(report) == len(expected)


@pytest.fixture
def database(spark, odd_dir) -> str:
    """A catalog database with copies of the small tables."""
    name = f"copies_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    for table, df in TableSet(spark, odd_dir).tables().items():
        df.write.saveAsTable(f"{name}.{table}")
    return name


def test_updates_are_applied_once_per_run(spark, odd_dir, database, monkeypatch):
    source = TableSet(spark, odd_dir)
    visits = lambda: counted(spark.table(f"{database}.er_patients").collect())
    once = hospital.adjust_satisfaction(source["er_patients"], bonus=3)
    with monkeypatch.context() as stopped:  # the run stops after the first table got its new rows
        stopped.setattr(databases, "UPDATES", {"adjust_satisfaction": databases.UPDATES["adjust_satisfaction"]})
        databases.database_updates_job(spark, database, "monday", {"bonus": "3"})
    assert visits() == counted(once.collect())
    changes = databases.database_updates_job(spark, database, "monday", {"bonus": "3"}).collect()
    assert visits() == counted(once.collect())
    renamed = social.rename_engagement_type(source["user_interactions"])
    assert counted(spark.table(f"{database}.user_interactions").collect()) == counted(renamed.collect())
    expected = Counter()
    for a, b in zip(*(df.select("patient_sat_score").collect() for df in (source["er_patients"], once))):
        expected["er_patients", str(a[0]), str(b[0])] += a != b
    expected["user_interactions", "Like", "Heart"] = source["user_interactions"].where("engagement_type = 'Like'").count()
    assert {tuple(r) for r in changes} == {(*k, n) for k, n in expected.items() if n}
    again = databases.database_updates_job(spark, database).collect()
    assert {r.table_name for r in again} == {"er_patients"}
    assert visits() == counted(hospital.adjust_satisfaction(once).collect())


def test_a_stop_while_rows_are_replaced_is_mended(spark, odd_dir, database, monkeypatch):
    def stop(*_):
        nothing = spark.createDataFrame([], spark.table(f"{database}.er_patients").schema)
        nothing.write.insertInto(f"{database}.er_patients", overwrite=True)
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
        stopped.setattr("pyspark.sql.classic.dataframe.DataFrame.drop", stop)
        databases.database_updates_job(spark, database, "tuesday")
    assert spark.table(f"{database}.er_patients").isEmpty()
    databases.database_updates_job(spark, database, "tuesday")
    expected = hospital.adjust_satisfaction(TableSet(spark, odd_dir)["er_patients"])
    assert counted(spark.table(f"{database}.er_patients").collect()) == counted(expected.collect())


def test_reports_follow_settings_and_replace_earlier_ones(spark, odd_dir, database):
    t = TableSet(spark, odd_dir)
    settings = {"as_of": "2024-06-01", "days": "60", "top_revenue_doctors.n": "3"}
    first = {r.report_name: r.row_count for r in databases.database_reports_job(spark, database, settings).collect()}
    assert len(first) == 27 and first["top_revenue_doctors"] == 3
    expected = social.inactive_users(t["users"], t["photos"], t["likes"], t["comments"], days=60, as_of=dt.datetime(2024, 6, 1))
    assert counted(spark.table(f"{database}.report_inactive_users").collect()) == counted(expected.collect())
    spark.table(f"{database}.follows").limit(0).write.mode("overwrite").saveAsTable(f"{database}.follows_none")
    spark.sql(f"INSERT OVERWRITE {database}.follows SELECT * FROM {database}.follows_none")
    second = {r.report_name: r.row_count for r in databases.database_reports_job(spark, database).collect()}
    assert second["mutual_follows"] == 0 < first["mutual_follows"] and second["top_revenue_doctors"] == 5


def test_settings_from_the_command_line(spark, odd_dir, database, capsys):
    assert main(["run", "top_revenue_doctors", "--database", database, "--set", "n=2"]) == 0
    assert capsys.readouterr().out.count("Dr") == 2
    assert main(["job", "database-updates", "--database", database, "--run", "x", "--set", "new=Love"]) == 0
    assert "Love" in capsys.readouterr().out
    for wrong in (["--set", "nn=2"], ["--set", "n=two"], ["--set", "n"]):
        with pytest.raises(SystemExit):
            main(["run", "top_revenue_doctors", "--data", odd_dir, *wrong])
    assert set(databases.REPORTS) and len(set(databases.REPORTS)) == 27 and len(TABLE_NAMES) == 11
