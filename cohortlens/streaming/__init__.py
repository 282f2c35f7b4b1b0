"""Incrementally maintained engagement counts with Structured Streaming."""

from importlib import resources

from cohortlens.streaming.changelog import ChangelogTable
from cohortlens.streaming.engagement import (
    current_likes,
    daily_engagement_counts,
    hourly_engagement_counts,
    named_hourly_engagement,
    photo_engagement_stream,
    start_current_likes,
    start_daily_engagement,
    start_hourly_engagement,
    start_photo_engagement_counts,
)


def reference_sql(name: str) -> str:
    """Text of a reference SQL file beside this package's code."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


__all__ = [
    "ChangelogTable",
    "current_likes",
    "daily_engagement_counts",
    "hourly_engagement_counts",
    "named_hourly_engagement",
    "photo_engagement_stream",
    "start_current_likes",
    "start_daily_engagement",
    "start_hourly_engagement",
    "start_photo_engagement_counts",
]
