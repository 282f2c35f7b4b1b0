"""Intermediate results in the shared folder that every executor reaches."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.workspace import work_dir

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The folders that ``stored`` made for the result that is being built, if only that will stay.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder, and read back.

    Later steps reread the files instead of computing the rows again, also after executors are lost.
    Spark therefore removes the shuffle files of ``df`` as soon as it is written, so that a job of many
    steps needs disk for the shuffles of one step only.
    """
    path = f"{work_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    conf = df.sparkSession.conf
    steps = _steps.get()
    if steps is not None:
        steps.append(path)
    before = conf.get(REMOVE_SHUFFLES, "false")
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(REMOVE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_without_steps(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """What ``build()`` returns, written like :func:`stored`; what ``stored`` wrote for it is removed then.

    An operator of many steps so leaves only its result on disk, not a multiple of its input.
    """
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        result = build()
    finally:
        _steps.reset(outer)
    out = stored(result, name)
    for step in steps:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(step)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return out
