"""Where jobs keep their outputs, stream checkpoints and table versions.

The location is the cluster's shared checkpoint folder, read from the session setting
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory). Only a local-mode session
without either gets a fresh private folder, because there every task runs on this machine.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Root folder shared by every executor; raises on a cluster session that names none."""
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder every executor can reach before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="cohortlens-")
    sc.setCheckpointDir(folder)
    return folder


def stable_digest(text: str) -> str:
    """A short hex digest of a string that is the same in every process and run."""
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def source_fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """A digest of the files under ``paths``: their names, sizes and modification times.

    It changes when files are added, replaced or removed. Only the file listing is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return stable_digest(str(tuple(files.agg(F.count(F.lit(1)), F.sum(mark)).first())))


def job_folder(spark: SparkSession, kind: str, source: str) -> str:
    """A folder under the work root for one job kind over one source data set."""
    return f"{work_dir(spark)}/{kind}-{stable_digest(source)}"


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def written_once(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> str:
    """Path of the Parquet result under ``folder``; ``build()`` is only run if no earlier run finished it.

    A result counts once Spark has marked it as complete (its ``_SUCCESS`` file). What a stopped run
    left behind is passed over: the result then goes to the next free subfolder.
    """
    for attempt in count():
        path = f"{folder}/{attempt}"
        if _exists(spark, f"{path}/_SUCCESS"):
            return path
        if not _exists(spark, path):
            build().write.parquet(path)
            return path


def state_key(**state: object) -> str:
    """A folder name for one state of inputs, parameters and code."""
    return stable_digest(json.dumps(state, sort_keys=True, default=str))


def rewritten_table(
    spark: SparkSession, source: str, operation: str, params: Mapping[str, object], build: Callable[[], DataFrame]
) -> str:
    """Path of the table in ``source`` as ``operation`` rewrites it, written once per state of its files.

    The source stays as it is, so it can be read until the new table is complete and afterwards.
    """
    state = state_key(files=source_fingerprint(spark, [source]), operation=operation, **params)
    return written_once(spark, f"{job_folder(spark, 'tables', source)}/{operation}-{state}", build)


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own and read back, which cuts its lineage.

    A lost executor then costs a re-read of files, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/scratch/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
