"""A result table fed by a streaming aggregation in update mode.

Each micro-batch emits the new absolute value of every key it changed. The batch is appended,
partitioned by its batch id, and the current table is, per key, the row from the highest batch
id. A batch replayed after a failure re-emits the same absolute values, so appending it twice
changes nothing, and readers never see a half-applied batch because each append is one committed
Spark write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COLUMN = "changelog_batch"


class ChangelogTable:
    """The rows that a stream has updated so far, in ``root``, and the current row of each key."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: StructType) -> None:
        self.spark = spark
        self.changes_path = f"{root.rstrip('/')}/changes"
        self.keys = list(keys)
        self.schema = schema

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Append one micro-batch of updated rows (use as a ``foreachBatch`` function)."""
        updates.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode(
            "append"
        ).partitionBy(BATCH_COLUMN).parquet(self.changes_path)

    def read(self) -> DataFrame:
        """The current table: the latest row per key (one shuffle by key)."""
        try:
            changes = self.spark.read.parquet(self.changes_path)
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return self.spark.createDataFrame([], self.schema)  # no input has arrived yet
        values = [c for c in self.schema.names if c not in self.keys]
        latest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
        return latest.select(*[F.col(f"_v.{c}").alias(c) if c in values else c for c in self.schema.names])
