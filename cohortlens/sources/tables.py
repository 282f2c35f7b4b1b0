"""Loading one data set: eleven named tables from a folder or a catalog database."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortlens.sources.layout import mark_event_date
from cohortlens.sources.schemas import TABLE_COLUMNS, TABLE_NAMES, check_schema


class TableSet:
    """Resolves table names of one data set to checked DataFrames.

    ``location`` is either a folder holding ``<name>.parquet`` (file or folder) per table, or,
    with ``database`` set, ignored in favour of catalog tables ``database.<name>``. Every table is
    read lazily, its declared columns are checked against :mod:`cohortlens.sources.schemas`, and
    extra columns pass through. Each name is resolved once and cached on this object (the plan,
    not the data), so analyses sharing a table share its scan node.

    Text is compared exactly as stored unless ``collation`` names a Spark collation (for example
    ``"UTF8_LCASE"`` to ignore case, or ``"UNICODE_CI_AI"`` to ignore case and accents); it is
    then applied to every declared text column, so equality, grouping and distinct counts on
    those columns follow it.

    ``event_dates`` says that the event tables were written by
    :func:`~cohortlens.sources.write_event_table`, so that look-backs may skip whole dates by their
    ``event_date`` column. Otherwise a column of that name is like any other.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        *,
        database: str | None = None,
        file_pattern: str = "{name}.parquet",
        file_format: str = "parquet",
        collation: str | None = None,
        event_dates: bool = False,
    ) -> None:
        if location is None and database is None:
            raise ValueError("give a folder location or a catalog database")
        self.spark = spark
        self.location = location.rstrip("/") if location else None
        self.database = database
        self.file_pattern = file_pattern
        self.file_format = file_format
        self.collation = collation
        self.event_dates = event_dates
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Storage path of a table in a folder data set."""
        if self.location is None:
            raise ValueError("a catalog data set has no folder paths")
        return f"{self.location}/{self.file_pattern.format(name=name)}"

    def table(self, name: str) -> DataFrame:
        """The checked DataFrame of one table."""
        key = name.lower()
        if key not in self._frames:
            if self.database is not None:
                df = self.spark.table(f"{self.database}.{key}")
            else:
                df = self.spark.read.format(self.file_format).load(self.path(key))
            if key in TABLE_NAMES:
                check_schema(key, df.schema)
                if self.collation:
                    text = [c for c, t in TABLE_COLUMNS[key].items() if t == StringType()]
                    df = df.withColumns({c: F.collate(c, self.collation) for c in text})
                if self.event_dates:
                    df = mark_event_date(df)
            self._frames[key] = df
        return self._frames[key]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def tables(self, names: Iterable[str] = TABLE_NAMES) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in names}


def table_sizes(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``, computed in a single Spark job.

    Each count is a global aggregate over a scan that reads no column, so only Parquet footers
    and row groups are touched.
    """
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def load_table_set(
    spark: SparkSession,
    location: str | None = None,
    *,
    database: str | None = None,
    names: Iterable[str] = TABLE_NAMES,
) -> DataFrame:
    """Load and check every named table, returning their sizes (fails fast on a bad schema)."""
    tables = TableSet(spark, location, database=database)
    return table_sizes(tables.tables(names))
