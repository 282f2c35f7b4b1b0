"""Batch jobs that run a family of analyses over one data set and write every result.

Each result is written to its own folder under the job's, named for the state of the source files. A
job that stops part-way can simply be rerun: results that are complete for that source are kept and
only the missing ones are computed. The rewrites (satisfaction bonus, engagement-type recode) read the
source and write a new table, so a rerun never applies them twice.

The social jobs compute the per-photo counts that most of their reports need once per source
and share them across reports, so the largest tables are aggregated by photo once. The counts
are written to the job's folder on shared storage and read back, so a lost executor or a rerun
never recomputes them from the raw tables.

Each job returns one summary row per output: ``report``, ``location`` and the ``row_count`` read back
from what was written.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import __version__
from cohortlens.plans import campaigns, hospital, social
from cohortlens.sources import TableSet
from cohortlens.sources.schemas import TABLE_NAMES
from cohortlens.sources.workspace import job_folder, source_fingerprint, state_key, written_once


class JobInputs:
    """The tables of a data set plus intermediates shared by all reports of one job run.

    A shared intermediate is built on first use, once, under a lock, so reports running in
    parallel threads wait for it instead of each computing it; if every report was already
    written, it is never computed. It is written to ``store_root``, a folder on shared storage, once for
    each ``store_key`` and read back, which cuts its lineage: a lost executor costs a re-read, not a
    recomputation from the raw tables, and a rerun after a stop reuses it.
    """

    def __init__(
        self, tables: TableSet, shared: Mapping[str, Callable[[TableSet], DataFrame]],
        store_root: str | None = None, store_key: Mapping[str, str] | None = None,
        as_of: dt.datetime | None = None,
    ) -> None:
        self.tables = tables
        self.as_of = as_of
        self._builders = dict(shared)
        self._built: dict[str, DataFrame] = {}
        self._lock = threading.Lock()
        self._store_root = store_root
        self._store_key = dict(store_key or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._builders:
            return self.tables[name]
        with self._lock:
            if name not in self._built:
                self._built[name] = self._materialise(name)
            return self._built[name]

    def _materialise(self, name: str) -> DataFrame:
        spark, build = self.tables.spark, self._builders[name]
        folder = f"{self._store_root}/{name}-{state_key(**self._store_key)}"
        return spark.read.parquet(written_once(spark, folder, lambda: build(self.tables)))


Report = Callable[[JobInputs], DataFrame]

HOSPITAL_REPORTS: dict[str, Report] = {
    "top_revenue_doctors": lambda t: hospital.top_revenue_doctors(t["er_doctor"]),
    "departments_with_falling_wait": lambda t: hospital.departments_with_falling_wait(
        t["er_patients"]
    ),
    "doctor_gender_ratio": lambda t: hospital.doctor_gender_ratio(t["er_doctor"],
                                                                  t["er_patients"]),
    "doctor_satisfaction": lambda t: hospital.doctor_satisfaction(t["er_doctor"],
                                                                  t["er_patients"]),
    "doctor_race_diversity": lambda t: hospital.doctor_race_diversity(t["er_doctor"],
                                                                      t["er_patients"]),
    "department_bill_gender_ratio": lambda t: hospital.department_bill_gender_ratio(
        t["er_doctor"], t["er_patients"]
    ),
}

SOCIAL_OBJECTIVE_REPORTS: dict[str, Report] = {
    "user_activity_summary": lambda t: social.user_activity_summary(
        t["users"], t["photos"], t["likes"], t["comments"]
    ),
    "avg_tags_per_post": lambda t: social.avg_tags_per_post(t["photo_tags"]),
    "top_users_by_engagement_rate": lambda t: social.top_users_by_engagement_rate(
        t["photos"], t["likes"], t["comments"], counts=t["photo_counts"]
    ),
    "most_followed_users": lambda t: social.most_followed_users(t["follows"]),
    "most_following_users": lambda t: social.most_following_users(t["follows"]),
    "user_avg_engagement_rate": lambda t: social.user_avg_engagement_rate(
        t["users"], t["photos"], t["likes"], t["comments"], counts=t["photo_counts"]
    ),
    "users_who_never_liked": lambda t: social.users_who_never_liked(t["users"], t["likes"]),
    "user_totals": lambda t: social.user_totals(
        t["users"], t["photos"], t["likes"], t["comments"], t["photo_tags"],
        counts=t["photo_counts"],
    ),
    "user_like_hour_engagement": lambda t: social.user_like_hour_engagement(
        t["users"], t["likes"], t["comments"]
    ),
    "user_distinct_totals": lambda t: social.user_distinct_totals(
        t["users"], t["photos"], t["likes"], t["comments"], t["photo_tags"],
        counts=t["photo_counts"],
    ),
    "user_total_engagement": lambda t: social.user_total_engagement(
        t["users"], t["likes"], t["comments"]
    ),
    "top_tags_by_avg_likes": lambda t: social.top_tags_by_avg_likes(
        t["photo_tags"], t["tags"], t["photos"], t["likes"], counts=t["photo_counts"]
    ),
    "mutual_follows": lambda t: social.mutual_follows(t["follows"]),
}

SOCIAL_SUBJECTIVE_REPORTS: dict[str, Report] = {
    "users_with_platform_totals": lambda t: social.users_with_platform_totals(
        t["users"], t["likes"], t["comments"], t["follows"]
    ),
    "inactive_users": lambda t: social.inactive_users(
        t["users"], t["photos"], t["likes"], t["comments"], as_of=t.as_of
    ),
    "top_tags_by_usage": lambda t: social.top_tags_by_usage(
        t["tags"], t["photo_tags"], t["likes"], t["comments"], counts=t["photo_counts"]
    ),
    "user_hourly_engagement": lambda t: social.user_hourly_engagement(
        t["users"], t["likes"], t["comments"]
    ),
    "creator_metrics": lambda t: social.creator_metrics(
        t["users"], t["photos"], t["likes"], t["comments"], t["follows"],
        counts=t["photo_counts"],
    ),
    "user_segments": lambda t: social.user_segments(
        t["users"], t["photos"], t["likes"], t["comments"], t["follows"],
        counts=t["photo_counts"],
    ),
    "campaign_kpis": lambda t: campaigns.campaign_kpis(t["ad_campaigns"]),
    "influencer_candidates": lambda t: social.influencer_candidates(
        t["users"], t["photos"], t["likes"], t["comments"], t["follows"],
        counts=t["photo_counts"],
    ),
}


DASHBOARD_REPORTS: dict[str, Report] = {
    "department_wait_summary": lambda t: hospital.department_wait_summary(t["er_patients"]),
    "department_wait_percentiles": lambda t: hospital.department_wait_percentiles(
        t["er_patients"]
    ),
    "satisfaction_by_wait_band": lambda t: hospital.satisfaction_by_wait_band(t["er_patients"]),
    "department_revisit_rate": lambda t: hospital.department_revisit_rate(t["er_patients"]),
    "monthly_active_users": lambda t: social.monthly_active_users(
        t["users"], t["photos"], t["likes"], t["comments"]
    ),
    "signup_cohort_retention": lambda t: social.signup_cohort_retention(
        t["users"], t["photos"], t["likes"], t["comments"]
    ),
    "post_hour_engagement": lambda t: social.post_hour_engagement(
        t["photos"], t["likes"], t["comments"], counts=t["photo_counts"]
    ),
    "tag_monthly_usage": lambda t: social.tag_monthly_usage(
        t["tags"], t["photo_tags"], t["photos"]
    ),
    "follow_back_rates": lambda t: social.follow_back_rates(t["follows"]),
    "engagement_type_mix": lambda t: social.engagement_type_mix(t["user_interactions"]),
    "campaign_portfolio_kpis": lambda t: campaigns.campaign_portfolio_kpis(t["ad_campaigns"]),
}


# Reports whose result changes with the time they look back from.
TIME_DEPENDENT = frozenset({"inactive_users"})


def publish_reports(
    spark: SparkSession, tables: JobInputs, reports: Mapping[str, Report], out_root: str,
    source_key: str, concurrent_reports: int = 8,
) -> dict[str, str]:
    """Write every report not complete yet for ``source_key``; returns the location of each.

    Reports are independent, so up to ``concurrent_reports`` of them are submitted at once from
    driver threads; the scheduler interleaves their stages, which keeps executors busy while one
    report waits on a small final stage.
    """

    def publish(item: tuple[str, Report]) -> str:
        name, build = item
        key = {"source": source_key, "library": __version__}
        if name in TIME_DEPENDENT:
            key["as_of"] = tables.as_of
        return written_once(spark, f"{out_root}/{name}-{state_key(**key)}", lambda: build(tables))

    with ThreadPoolExecutor(max_workers=max(1, concurrent_reports)) as pool:
        return dict(zip(reports, pool.map(publish, reports.items())))


def summarize(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    """One row per output with the row count read back from its files."""
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(location).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("report"), F.lit(location).alias("location"), "row_count")
        for name, location in locations.items()
    ])


def _photo_counts(tables: TableSet) -> DataFrame:
    return social.photo_counts(tables["likes"], tables["comments"], tables["photo_tags"])


def _run(spark: SparkSession, location: str, kind: str, reports: Mapping[str, Report],
         rewrites: Mapping[str, Callable[[SparkSession, str], str]],
         share_photo_counts: bool = False, as_of: dt.datetime | None = None) -> DataFrame:
    tables = TableSet(spark, location)
    out_root = job_folder(spark, kind, location)
    source = source_fingerprint(spark, [tables.path(name) for name in TABLE_NAMES])
    inputs = JobInputs(
        tables, {"photo_counts": _photo_counts} if share_photo_counts else {},
        store_root=job_folder(spark, "jobs/shared", location),
        store_key={"source": source, "library": __version__}, as_of=as_of,
    )
    outputs = publish_reports(spark, inputs, reports, out_root, source)
    for name, rewrite in rewrites.items():
        outputs[name] = rewrite(spark, location)
    return summarize(spark, outputs)


def hospital_reports_job(spark: SparkSession, location: str) -> DataFrame:
    """The six hospital reports plus the satisfaction rewrite of ``er_patients``."""
    return _run(spark, location, "jobs/hospital", HOSPITAL_REPORTS, {
        "adjust_satisfaction": hospital.write_adjusted_satisfaction,
    })


def social_objective_reports_job(spark: SparkSession, location: str) -> DataFrame:
    """The thirteen objective social analyses."""
    return _run(spark, location, "jobs/social_objective", SOCIAL_OBJECTIVE_REPORTS, {},
                share_photo_counts=True)


def social_subjective_reports_job(
    spark: SparkSession, location: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """The subjective social and campaign analyses plus the engagement-type rewrite.

    Inactivity is judged as of ``as_of``, by default the start of the present day, so that a rerun on
    the same day finds its earlier result and one on another day does not.
    """
    as_of = as_of or dt.datetime.combine(dt.date.today(), dt.time())
    return _run(spark, location, "jobs/social_subjective", SOCIAL_SUBJECTIVE_REPORTS, {
        "rename_engagement_type": social.write_renamed_engagement_type,
    }, share_photo_counts=True, as_of=as_of)


def dashboard_reports_job(spark: SparkSession, location: str) -> DataFrame:
    """The operational dashboards: emergency-room waits, returns and satisfaction, user
    activity and retention, posting hours, hashtag trends, follow-backs, interaction types and
    the campaign portfolio."""
    return _run(spark, location, "jobs/dashboards", DASHBOARD_REPORTS, {},
                share_photo_counts=True)
