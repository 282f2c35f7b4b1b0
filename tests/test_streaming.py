"""Streaming counts equal the batch analyses, update per batch and resume after a stop."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortlens.plans import social
from cohortlens.streaming import (
    ChangelogTable,
    current_likes,
    daily_engagement_counts,
    named_hourly_engagement,
    start_current_likes,
    start_daily_engagement,
    start_hourly_engagement,
    start_photo_engagement_counts,
)
from helpers import rows_of


def _split(src: str, dest: Path, parts: int) -> list[Path]:
    """Cut a table into ``parts`` files in row order, as if they had arrived one by one."""
    table = pq.read_table(src)
    dest.mkdir(parents=True, exist_ok=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        f = dest / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), f)
        files.append(f)
    return files


def _staged(src_dir: str, work: Path, name: str, parts: int, first: int) -> tuple[Path, list]:
    """Split a table into ``parts`` files, exposing only the first ``first`` in a folder."""
    pieces = _split(f"{src_dir}/{name}.parquet", work / f"{name}_all", parts)
    live = work / name
    live.mkdir(parents=True, exist_ok=True)
    for f in pieces[:first]:
        (live / f.name).write_bytes(f.read_bytes())
    return live, pieces


def _release(live: Path, pieces: list) -> None:
    for f in pieces:
        (live / f.name).write_bytes(f.read_bytes())


def test_hourly_engagement_stream_resumes_and_counts_once(spark, odd_dir, scratch_dir):
    work = scratch_dir / "stream_hourly"
    likes_dir, likes_parts = _staged(odd_dir, work, "likes", 4, 2)
    comments_dir, comments_parts = _staged(odd_dir, work, "comments", 4, 2)
    users = spark.read.parquet(f"{odd_dir}/users.parquet")
    root = str(work / "job")

    query, table = start_hourly_engagement(spark, str(likes_dir), str(comments_dir), root,
                                           max_files_per_trigger=1)
    query.awaitTermination()
    assert len(query.recentProgress) >= 2
    assert "username" not in table.read().columns
    partial = social.user_hourly_engagement(
        users, spark.read.parquet(str(likes_dir)), spark.read.parquet(str(comments_dir))
    )
    named = named_hourly_engagement(table.read(), users)
    assert sorted(rows_of(named.select(*partial.columns))) == sorted(rows_of(partial))

    # Stop, more files arrive, restart from the same checkpoint.
    _release(likes_dir, likes_parts[2:])
    _release(comments_dir, comments_parts[2:])
    query, table = start_hourly_engagement(spark, str(likes_dir), str(comments_dir), root,
                                           max_files_per_trigger=1)
    query.awaitTermination()
    full = social.user_hourly_engagement(
        users, spark.read.parquet(f"{odd_dir}/likes.parquet"),
        spark.read.parquet(f"{odd_dir}/comments.parquet"),
    )
    named = named_hourly_engagement(table.read(), users)
    assert sorted(rows_of(named.select(*full.columns))) == sorted(rows_of(full))


def test_photo_counts_stream_matches_batch(spark, sf0001, scratch_dir):
    work = scratch_dir / "stream_photos"
    likes_dir, _ = _staged(sf0001, work, "likes", 3, 3)
    comments_dir, _ = _staged(sf0001, work, "comments", 3, 3)
    query, table = start_photo_engagement_counts(spark, str(likes_dir), str(comments_dir),
                                                 str(work / "job"), max_files_per_trigger=1)
    query.awaitTermination()
    counts = social.photo_counts(
        likes=spark.read.parquet(f"{sf0001}/likes.parquet"),
        comments=spark.read.parquet(f"{sf0001}/comments.parquet"),
    ).select("photo_id", "like_count", "comment_count")
    assert sorted(rows_of(table.read().select(*counts.columns))) == sorted(rows_of(counts))


def test_current_likes_do_not_depend_on_the_order_of_arrival(spark, odd_dir, scratch_dir):
    expected = None
    for order in (1, -1):
        work = scratch_dir / f"stream_current_likes{order}"
        pieces = _split(f"{odd_dir}/likes.parquet", work / "all", 4)[::order]
        live = work / "likes"
        live.mkdir()
        for k, piece in enumerate(pieces):  # every file arrives while the stream is stopped
            (live / f"{k}.parquet").write_bytes(piece.read_bytes())
            query, table = start_current_likes(spark, str(live), str(work / "job"))
            query.awaitTermination()
        rows = sorted(rows_of(table.read()), key=repr)
        assert rows == (expected or rows)
        expected = rows
    likes = spark.read.parquet(f"{odd_dir}/likes.parquet")
    assert expected == sorted(rows_of(current_likes(likes)), key=repr)
    assert sum(r[4] for r in expected) == likes.count()


def test_replayed_batches_and_missing_input_change_nothing(spark, scratch_dir):
    counts = spark.createDataFrame([(1, 5), (2, 6)], "photo_id long, like_count long")
    table = ChangelogTable(spark, str(scratch_dir / "replayed"), ["photo_id"], counts.schema)
    assert table.read().columns == counts.columns and table.read().isEmpty()
    for batch, rows in enumerate([counts, counts.where("photo_id = 1").withColumn("like_count", F.lit(9).cast("long"))]):
        table.write_batch(rows, batch)
        table.write_batch(rows, batch)
    assert sorted(rows_of(table.read())) == [(1, 9), (2, 6)]


def test_daily_engagement_stream_counts_late_rows_after_a_restart(spark, sf0001, scratch_dir):
    work = scratch_dir / "stream_daily"
    likes_dir, likes_parts = _staged(sf0001, work, "likes", 4, 2)
    comments_dir, comments_parts = _staged(sf0001, work, "comments", 4, 2)
    root = str(work / "job")
    query, table = start_daily_engagement(spark, str(likes_dir), str(comments_dir), root,
                                          max_files_per_trigger=1)
    query.awaitTermination()
    assert len(query.recentProgress) >= 2
    _release(likes_dir, likes_parts[2:])
    _release(comments_dir, comments_parts[2:])
    query, table = start_daily_engagement(spark, str(likes_dir), str(comments_dir), root,
                                          max_files_per_trigger=1)
    query.awaitTermination()
    full = daily_engagement_counts(spark.read.parquet(f"{sf0001}/likes.parquet"),
                                   spark.read.parquet(f"{sf0001}/comments.parquet"))
    assert sorted(rows_of(table.read().select(*full.columns))) == sorted(rows_of(full))
