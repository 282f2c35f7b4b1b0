"""Jobs that check and clean the raw tables: references that lead nowhere, spellings and repeated rows.

Both jobs write tables to a folder, by default a new one under the session's checkpoint folder, which they
log. The returned DataFrame is the report.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.graph import repeat_rows
from cohortlens.sources import TableSet
from cohortlens.sources.workspace import scratch_table, work_dir

log = logging.getLogger(__name__)

# Every reference between the tables: referring table and column, referred table and column.
REFERENCES = (
    ("photos", "user_id", "users", "id"),
    ("likes", "user_id", "users", "id"),
    ("likes", "photo_id", "photos", "id"),
    ("comments", "user_id", "users", "id"),
    ("comments", "photo_id", "photos", "id"),
    ("follows", "follower_id", "users", "id"),
    ("follows", "followee_id", "users", "id"),
    ("photo_tags", "photo_id", "photos", "id"),
    ("photo_tags", "tag_id", "tags", "id"),
    ("user_interactions", "user_id", "users", "id"),
    ("er_doctor", "patient_id", "er_patients", "patient_id"),
)


def referred_values(tables: Mapping[str, DataFrame] | TableSet) -> DataFrame:
    """``table_name, column_name, value, n, dangling`` for every distinct value of every referring column.

    Values are counted before they are shuffled, so one that half of a table refers to is one row.
    """
    used = reduce(DataFrame.unionByName, [
        tables[table].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(parent).alias("parent"), "value", "n")
        for table, column, parent, _ in REFERENCES
    ])
    present = reduce(DataFrame.unionByName, [
        tables[parent].select(F.lit(parent).alias("parent"), F.col(key).alias("value"), F.lit(True).alias("present")).distinct()
        for parent, key in sorted({(parent, key) for _, _, parent, key in REFERENCES})
    ])
    return used.join(present, ["parent", "value"], "left").select(
        "table_name", "column_name", "value", "n", (F.col("value").isNotNull() & F.col("present").isNull()).alias("dangling")
    )


def dangling_references(values: DataFrame) -> DataFrame:
    """Rows, nulls and dangling values of each reference, from :func:`referred_values`; also where none dangle."""
    every = values.sparkSession.createDataFrame([r[:2] for r in REFERENCES], "table_name string, column_name string")
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
    return every.join(values, ["table_name", "column_name"], "left").groupBy("table_name", "column_name").agg(
        count(F.lit(True)).alias("row_count"),
        count(F.col("value").isNull()).alias("null_rows"),
        count(F.col("dangling")).alias("dangling_rows"),
        F.count_if("dangling").alias("dangling_ids"),
    )


def dangling_rows(table: DataFrame, name: str, values: DataFrame) -> DataFrame:
    """The rows of ``table`` with a reference that leads nowhere, unchanged and each once."""
    columns = [column for referring, column, _, _ in REFERENCES if referring == name]
    marked, flags = table, []
    for column in columns:
        flags.append(f"dangling {column}")
        lost = values.where((F.col("table_name") == name) & (F.col("column_name") == column) & F.col("dangling"))
        lost = lost.select(F.col("value").alias(f"lost {column}"), F.lit(True).alias(flags[-1]))
        marked = marked.join(lost, marked[column] == lost[f"lost {column}"], "left")
    return marked.where(reduce(Column.__or__, [F.col(f"`{flag}`").isNotNull() for flag in flags])).select(*table.columns)


def dangling_references_job(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Check every reference between the tables of a data set, and set the rows aside that lead nowhere.

    The rows go to one quarantine table for each referring table, as Parquet in the new folder ``out``.
    """
    tables = TableSet(spark, location)
    values = scratch_table(referred_values(tables), "referred-values")
    folder = out or f"{work_dir(spark)}/quarantine/{uuid.uuid4().hex}"
    for name in dict.fromkeys(referring for referring, *_ in REFERENCES):
        dangling_rows(tables[name], name, values).write.parquet(f"{folder}/{name}")
    log.info("rows with dangling references: %s", folder)
    return dangling_references(values)


# Columns in which one thing is spelled in several ways.
SPELLED = {
    "er_patients": ("department_referral", "patient_gender", "patient_race"),
    "er_doctor": ("department_referral", "doctor_name"),
}
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def meaning(value: Column) -> Column:
    """What spellings of one thing have in common: case of A-Z, spaces and full stops are left out."""
    return F.translate(value, f"{CAPITALS} .", SMALL)


def counted_rows(table: DataFrame, n: str = "n") -> DataFrame:
    """Every distinct row once, with its number of repeats in column ``n``."""
    return table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias(n))


def spellings(rows: Mapping[str, DataFrame], n: str = "n") -> DataFrame:
    """Every stored spelling of the tables' columns with its chosen form, from :func:`counted_rows`.

    The chosen form of a meaning is the spelling that most rows of all tables have in that column, the
    first of them if several do, without spaces around it.
    """
    stored = reduce(DataFrame.unionByName, [
        rows[table].select(n, F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value")) for c in columns
        ])))
        .where("stored_value is not null").groupBy("column_name", "stored_value")
        .agg(F.sum(n).alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("table_name", F.lit(table))
        for table, columns in SPELLED.items()
    ])
    common = (
        stored.groupBy("column_name", "stored_value").agg(F.sum("row_count").alias("rows"))
        .groupBy("column_name", meaning(F.col("stored_value")).alias("meaning"))
        .agg(F.trim(F.min_by("stored_value", F.struct(-F.col("rows"), "stored_value"))).alias("clean_value"))
    )
    return stored.withColumn("meaning", meaning(F.col("stored_value"))).join(common, ["column_name", "meaning"]).select(
        "table_name", "column_name", "stored_value", "clean_value", "row_count", "distinct_rows"
    )


def respelled(table: DataFrame, name: str, forms: DataFrame) -> DataFrame:
    """``table`` with the chosen form in every spelled column; other columns and nulls stay."""
    clean = table
    for column in SPELLED[name]:
        own = forms.where((F.col("table_name") == name) & (F.col("column_name") == column))
        own = own.select(F.col("stored_value").alias("stored value"), F.col("clean_value").alias("clean value"))
        clean = clean.join(own, clean[column] == own["stored value"], "left").withColumn(column, F.col("clean value"))
        clean = clean.drop("stored value", "clean value")
    return clean.select(*table.columns)


def clean_hospital_tables_job(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Give departments, doctors, genders and races one spelling each, and drop exact repeats of rows.

    Writes both cleaned tables to the new folder ``out``, and the removed repeats, as they were stored, to
    tables of their own beside them. The report lists every stored spelling with its chosen form.
    """
    tables = TableSet(spark, location)
    rows = {name: scratch_table(counted_rows(tables[name], "row repeats"), f"{name}-rows") for name in SPELLED}
    forms = scratch_table(spellings(rows, "row repeats"), "spellings")
    folder = out or f"{work_dir(spark)}/cleaned/{uuid.uuid4().hex}"
    for name, counted in rows.items():
        respelled(counted.drop("row repeats"), name, forms).write.parquet(f"{folder}/{name}")
        again = counted.withColumn("row repeats", F.col("row repeats") - 1)
        repeat_rows(again, "row repeats").write.parquet(f"{folder}/{name}_repeats")
    log.info("cleaned tables: %s", folder)
    return forms
