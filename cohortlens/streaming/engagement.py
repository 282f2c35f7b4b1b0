"""Streaming versions of the per-photo and per-user-hour engagement counts.

``likes`` and ``comments`` are read as append-only Parquet streams (new files in a folder);
their rows are stacked and grouped by key in one stateful aggregation, so the state holds one
row per key, never the events. No watermark is set: a late row updates its key like any other,
which the all-time counts require; state then grows with the number of keys (photos, or users
x 24 hours), not with the events. On a large deployment, use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on disk.

Progress and state live in the query's checkpoint folder, so a stopped query resumes from the
last committed batch and counts every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortlens import __version__
from cohortlens.functions import hour_of_day
from cohortlens.sources import TableSet
from cohortlens.sources.schemas import TABLE_COLUMNS
from cohortlens.sources.workspace import job_folder
from cohortlens.streaming.changelog import ChangelogTable


def _schema(table: str) -> StructType:
    schema = StructType()
    for name, dtype in TABLE_COLUMNS[table].items():
        schema.add(name, dtype, True)
    return schema


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """An append-only stream of one table's files, with its declared columns.

    ``path`` may be a folder that receives new files, a single file or a glob.
    """
    reader = spark.readStream.schema(_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def as_stream_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a single file can feed a file stream."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


# A backlog is worked off in batches of this many files.
FILES_PER_BATCH = 200


def photo_engagement_stream(likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Like and comment rows per photo id over two (streaming or static) inputs."""
    stacked = likes.select("photo_id", F.lit(1).alias("_l")).unionByName(
        comments.select("photo_id", F.lit(1).alias("_c")), allowMissingColumns=True
    )
    return stacked.groupBy("photo_id").agg(
        F.count("_l").alias("like_count"), F.count("_c").alias("comment_count")
    )


def hourly_engagement_counts(likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Likes and comments per (user_id, hour of day); NULL users and times are dropped."""

    def events(df: DataFrame, flag: str) -> DataFrame:
        keep = F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
        return df.where(keep).select(
            "user_id", hour_of_day("created_at").alias("engagement_hour"), F.lit(1).alias(flag)
        )

    stacked = events(likes, "_l").unionByName(events(comments, "_c"), allowMissingColumns=True)
    return stacked.groupBy("user_id", "engagement_hour").agg(
        F.count("_l").alias("total_likes"), F.count("_c").alias("total_comments")
    )


def daily_engagement_counts(likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Likes and comments per calendar day of ``created_at``; rows with no time are dropped.

    Keyed by event day, so the streaming state is one row per day (a few hundred a year) and
    needs no watermark: a row arriving weeks late still updates its day, and nothing is
    discarded as too late. The hot photo or account does not matter here; every day's count is
    pre-combined per partition before the shuffle.
    """

    def events(df: DataFrame, flag: str) -> DataFrame:
        return df.where(F.col("created_at").isNotNull()).select(
            F.to_date("created_at").alias("day"), F.lit(1).alias(flag)
        )

    stacked = events(likes, "_l").unionByName(events(comments, "_c"), allowMissingColumns=True)
    return stacked.groupBy("day").agg(
        F.count("_l").alias("likes"), F.count("_c").alias("comments")
    )


def start_daily_engagement(
    spark: SparkSession,
    likes_path: str,
    comments_path: str,
    root: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, ChangelogTable]:
    """Start the per-day counts stream; results go to a changelog table under ``root``."""
    counts = daily_engagement_counts(
        read_stream(spark, likes_path, "likes", max_files_per_trigger),
        read_stream(spark, comments_path, "comments", max_files_per_trigger),
    )
    table = ChangelogTable(spark, f"{root}/result", ["day"], counts.schema)
    writer = counts.writeStream.outputMode("update").foreachBatch(table.write_batch)
    query = _trigger(writer.option("checkpointLocation", f"{root}/checkpoint"), trigger).start()
    return query, table


def current_likes(likes: DataFrame) -> DataFrame:
    """One row per user and photo: first and last time of the like, and its rows with all repeats.

    Earliest, latest and count do not depend on the order of arrival, so late and repeated rows are
    like any others. A like without user is one of an unknown user; rows without time only count.
    """
    return likes.groupBy("user_id", "photo_id").agg(
        F.min("created_at").alias("first_liked_at"), F.max("created_at").alias("last_liked_at"),
        F.count(F.lit(1)).alias("like_rows"),
    )


def start_current_likes(
    spark: SparkSession,
    likes_path: str,
    root: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, ChangelogTable]:
    """Start the stream of current likes; results go to a changelog table under ``root``."""
    likes = current_likes(read_stream(spark, likes_path, "likes", max_files_per_trigger))
    table = ChangelogTable(spark, f"{root}/result", ["user_id", "photo_id"], likes.schema)
    writer = likes.writeStream.outputMode("update").foreachBatch(table.write_batch)
    query = _trigger(writer.option("checkpointLocation", f"{root}/checkpoint"), trigger).start()
    return query, table


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_photo_engagement_counts(
    spark: SparkSession,
    likes_path: str,
    comments_path: str,
    root: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, ChangelogTable]:
    """Start the per-photo counts stream; results go to a changelog table under ``root``."""
    counts = photo_engagement_stream(
        read_stream(spark, likes_path, "likes", max_files_per_trigger),
        read_stream(spark, comments_path, "comments", max_files_per_trigger),
    )
    table = ChangelogTable(spark, f"{root}/result", ["photo_id"], counts.schema)
    writer = counts.writeStream.outputMode("update").foreachBatch(table.write_batch)
    query = _trigger(writer.option("checkpointLocation", f"{root}/checkpoint"), trigger).start()
    return query, table


def start_hourly_engagement(
    spark: SparkSession,
    likes_path: str,
    comments_path: str,
    root: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, ChangelogTable]:
    """Start the per-user, per-hour counts stream; results go to a changelog table under ``root``.

    The table holds ``user_id``, ``engagement_hour`` and the two counts; names are attached
    when it is read (:func:`named_hourly_engagement`). A micro-batch therefore costs the size of
    its updates and never reads ``users``, however large that table is.
    """
    counts = hourly_engagement_counts(
        read_stream(spark, likes_path, "likes", max_files_per_trigger),
        read_stream(spark, comments_path, "comments", max_files_per_trigger),
    )
    table = ChangelogTable(spark, f"{root}/result", ["user_id", "engagement_hour"], counts.schema)
    writer = counts.writeStream.outputMode("update").foreachBatch(table.write_batch)
    query = _trigger(writer.option("checkpointLocation", f"{root}/checkpoint"), trigger).start()
    return query, table


def named_hourly_engagement(counts: DataFrame, users: DataFrame) -> DataFrame:
    """Per-user, per-hour counts with each user's name; counts of unknown users are dropped."""
    names = users.select(F.col("id").alias("user_id"), "username")
    return counts.join(names, "user_id").select(
        "user_id", "username", "engagement_hour", "total_likes", "total_comments"
    )


def streaming_hourly_engagement_from(spark: SparkSession, location: str) -> DataFrame:
    """Stream a data set's likes and comments through the hourly counts and read the result.

    Runs until all present input is processed; a rerun over the same source resumes from its
    checkpoint and only counts files that arrived since. The checkpoint is keyed by library
    version, because a changed query plan cannot resume an older plan's state.
    """
    tables = TableSet(spark, location)
    root = job_folder(spark, f"streams/hourly_engagement-{__version__}", location)
    query, table = start_hourly_engagement(
        spark, as_stream_glob(tables.path("likes")), as_stream_glob(tables.path("comments")), root,
        max_files_per_trigger=FILES_PER_BATCH,
    )
    query.awaitTermination()
    return named_hourly_engagement(table.read(), tables["users"])


def streaming_photo_engagement_counts_from(spark: SparkSession, location: str) -> DataFrame:
    """Stream a data set's likes and comments through the per-photo counts and read the result."""
    tables = TableSet(spark, location)
    root = job_folder(spark, f"streams/photo_engagement-{__version__}", location)
    query, table = start_photo_engagement_counts(
        spark, as_stream_glob(tables.path("likes")), as_stream_glob(tables.path("comments")), root,
        max_files_per_trigger=FILES_PER_BATCH,
    )
    query.awaitTermination()
    return table.read().select("photo_id", "like_count", "comment_count")


def streaming_daily_engagement_from(spark: SparkSession, location: str) -> DataFrame:
    """Stream a data set's likes and comments through the per-day counts and read the result."""
    tables = TableSet(spark, location)
    root = job_folder(spark, f"streams/daily_engagement-{__version__}", location)
    query, table = start_daily_engagement(
        spark, as_stream_glob(tables.path("likes")), as_stream_glob(tables.path("comments")), root,
        max_files_per_trigger=FILES_PER_BATCH,
    )
    query.awaitTermination()
    return table.read().select("day", "likes", "comments")


def streaming_current_likes_from(spark: SparkSession, location: str) -> DataFrame:
    """Stream a data set's likes through the current likes and read the result."""
    root = job_folder(spark, f"streams/current_likes-{__version__}", location)
    query, table = start_current_likes(
        spark, as_stream_glob(TableSet(spark, location).path("likes")), root, max_files_per_trigger=FILES_PER_BATCH
    )
    query.awaitTermination()
    return table.read()
