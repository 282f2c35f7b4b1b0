"""From raw documents to training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)``, where ``docs`` is read from
Parquet files, and returns a DataFrame with the columns of ``documents``, except the last, whose rows are pieces of training sequences. What a
stage removes is gone for the next one. :func:`run` applies them to the ``documents`` of a folder and
writes every result, so a later stage never repeats an earlier one's work.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, packing, quality_rules, secret_scan, similar_sets
from cohortlens.llm.tables import stored, stored_without_steps


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules.

    Texts are measured once and written with their measures. The limits are written too, so Spark knows
    how small they are and brings them to the texts.
    """
    measured = stored(quality_rules.measure_documents(docs, docs.columns), "measures")
    limits = stored(quality_rules.group_limits(measured), "limits")
    return quality_rules.judge(measured, limits).where("kept").select("row.*")


def numbered_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` as the struct ``row``, with a ``key`` that no two rows share.

    The key is the row's place in its Parquet file and the number of that file, so it is the same
    each time the rows are read.
    """
    place = docs.select(F.struct(*docs.columns).alias("row"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    files = sorted(r.file for r in place.select("file").distinct().collect())
    numbers = spark.createDataFrame(list(enumerate(files)), "number bigint, file string")
    return place.join(F.broadcast(numbers), "file").select("row", (F.shiftleft("number", 40) + F.col("at")).alias("key"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of rows whose texts are nearly the same, the one with the smallest id.

    Ids need not be unique or present: one row of each group stays, whatever ids its rows have.
    """
    rows = numbered_rows(spark, docs)
    groups = similar_sets.near_duplicates(rows.select("key", "row.text"), doc_id="key").select(F.col("doc_id").alias("key"), "component_id")
    doc_id = F.col("row.doc_id")
    order = F.struct(doc_id.isNull().alias("missing"), doc_id.alias("id"), "key")
    first = groups.join(rows.select("key", order.alias("order")), "key").groupBy("component_id").agg(F.min("order").alias("first"))
    copies = stored(groups.join(first.select("first.key"), "key", "left_anti").select("key"), "copies")
    return rows.join(similar_sets.sent_if_few(copies), "key", "left_anti").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    marked = decontamination.mark_contamination(docs, benchmark, keep=docs.columns)
    return marked.where("leak.n_hit = 0").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    scanned = secret_scan.scan_secrets(docs, keep=docs.columns)
    text = secret_scan.masked(F.col("row.text"), F.col("secrets"))
    masked = scanned.select("row.*", text.alias("__masked"))
    changed = {"text": F.col("__masked"), "n_chars": F.length("__masked").cast("bigint")}
    return masked.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored_without_steps(spark, name.replace(" ", "-"), partial(stage, spark, docs, folder))
    return docs
