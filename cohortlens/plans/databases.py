"""Jobs on the tables of a named catalog database, with parameters set for the run.

Parameters are given by name, as text: ``as_of=2024-12-01`` sets it for every report that has such a
parameter, ``top_revenue_doctors.n=10`` for one report only.
"""

from __future__ import annotations

import datetime as dt
import inspect
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import to_timestamp_ntz
from cohortlens.plans import campaigns, hospital, jobs, social
from cohortlens.sources import TABLE_NAMES, TableSet
from cohortlens.sources.workspace import job_folder, scratch_table, written_once

REPORTS = (*jobs.HOSPITAL_REPORTS, *jobs.SOCIAL_OBJECTIVE_REPORTS, *jobs.SOCIAL_SUBJECTIVE_REPORTS)
REPORT_PREFIX = "report_"

PARSERS: dict[str, Callable[[str], object]] = {
    "int": int,
    "float": float,
    "str": str,
    "bool": lambda text: {"true": True, "false": False}[text.lower()],
    "Column | None": to_timestamp_ntz,
    "dt.datetime | str | Column | None": lambda text: dt.datetime.fromisoformat(text),
}


def analysis(name: str) -> Callable[..., DataFrame]:
    """The function of an analysis, whose first parameters are the tables that it needs."""
    for module in (hospital, social, campaigns):
        found = getattr(module, name, None)
        if inspect.isfunction(found) and found.__module__ == module.__name__ and set(inspect.signature(found).parameters) & set(TABLE_NAMES):
            return found
    raise ValueError(f"unknown analysis {name!r}")


def parameters(name: str, settings: Mapping[str, str]) -> dict[str, object]:
    """The ``settings`` that concern one analysis, as values of its parameters' types."""
    chosen = {}
    for parameter in inspect.signature(analysis(name)).parameters.values():
        text = settings.get(f"{name}.{parameter.name}", settings.get(parameter.name))
        if text is not None and parameter.annotation in PARSERS:
            try:
                chosen[parameter.name] = PARSERS[parameter.annotation](text)
            except (KeyError, ValueError):
                raise ValueError(f"{name}: {text!r} is no value for {parameter.name}") from None
    return chosen


def check_settings(names: tuple[str, ...], settings: Mapping[str, str]) -> None:
    """Fail if a setting concerns none of the analyses, rather than ignore it."""
    known = {
        key for name in names for p in inspect.signature(analysis(name)).parameters.values() if p.annotation in PARSERS
        for key in (p.name, f"{name}.{p.name}")
    }
    if unknown := sorted(set(settings) - known):
        raise ValueError(f"no such parameter: {', '.join(unknown)}")


def run_analysis(tables: TableSet, name: str, settings: Mapping[str, str] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """One analysis over the tables of a data set; ``counts`` may hold the per-photo counts already."""
    function = analysis(name)
    wanted = inspect.signature(function).parameters
    shared = {"counts": counts} if counts is not None and "counts" in wanted else {}
    return function(**{t: tables[t] for t in wanted if t in TABLE_NAMES}, **shared, **parameters(name, settings or {}))


def database_reports_job(spark: SparkSession, database: str, settings: Mapping[str, str] | None = None, into: str | None = None) -> DataFrame:
    """Run every report on the tables of ``database`` and write each result as a table.

    Results are named ``report_<name>`` and go to the database ``into``, by default the same one. They
    replace those of an earlier run. Returns ``report_name, row_count``.
    """
    settings = settings or {}
    check_settings(REPORTS, settings)
    tables = TableSet(spark, database=database)
    counts = scratch_table(social.photo_counts(tables["likes"], tables["comments"], tables["photo_tags"]), "photo-counts")
    target = lambda name: f"{into or database}.{REPORT_PREFIX}{name}"

    def publish(name: str) -> None:
        run_analysis(tables, name, settings, counts).write.mode("overwrite").saveAsTable(target(name))

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(publish, REPORTS))
    return reduce(DataFrame.unionByName, [
        spark.table(target(name)).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("report_name"), "row_count")
        for name in REPORTS
    ])


# The analyses that rewrite a table, with the table and the column that they change.
UPDATES = {
    "adjust_satisfaction": ("er_patients", "patient_sat_score"),
    "rename_engagement_type": ("user_interactions", "engagement_type"),
}


def database_updates_job(spark: SparkSession, database: str, run: str | None = None, settings: Mapping[str, str] | None = None) -> DataFrame:
    """Apply the satisfaction bonus and the engagement-type renaming to the tables of ``database``.

    ``run`` names the run, for example by its date. Started again under that name, as after a stop, the job
    applies each update once; without a name every call is a run of its own. The new rows are first
    written to the checkpoint folder and then replace the table's, so a stop while they do is mended by
    the next start. Nothing else should write to the tables in between.

    Returns ``table_name, old_value, new_value, row_count`` for the values that changed.
    """
    settings = settings or {}
    check_settings(tuple(UPDATES), settings)
    folder = job_folder(spark, f"updates/{database}", run or uuid.uuid4().hex)
    changes = []
    for name, (table, column) in UPDATES.items():
        changes.append(spark.read.parquet(written_once(
            spark, f"{folder}/{table}-changes", lambda: _update(spark, f"{database}.{table}", f"{folder}/{table}", name, column, settings)
        )).select(F.lit(table).alias("table_name"), "old_value", "new_value", "row_count"))
    return reduce(DataFrame.unionByName, changes)


def _update(spark: SparkSession, table: str, folder: str, name: str, column: str, settings: Mapping[str, str]) -> DataFrame:
    """Replace the rows of ``table`` by the updated ones in ``folder``, and return what changed."""

    def updated() -> DataFrame:
        rows = spark.table(table)
        return analysis(name)(rows.withColumn("value before", F.col(column)), **parameters(name, settings))

    rows = spark.read.parquet(written_once(spark, folder, updated))
    rows.drop("value before").write.insertInto(table, overwrite=True)
    changed = rows.where(~F.col("value before").eqNullSafe(F.col(column)))
    return changed.groupBy(
        F.col("value before").cast("string").alias("old_value"), F.col(column).cast("string").alias("new_value")
    ).agg(F.count(F.lit(1)).alias("row_count"))
