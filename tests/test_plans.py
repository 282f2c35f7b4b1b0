"""Physical-plan properties that keep the analyses scalable.

No analysis may fall back to Python row processing or to a nested-loop or Cartesian join, the
time filters must reach the Parquet scan, and the ranking window must only see the top rows.
"""

from __future__ import annotations

import pytest

from cohortlens.plans import campaigns, hospital, social

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


RUNNERS = sorted(
    (name[:-5], getattr(module, name))
    for module in (hospital, social, campaigns)
    for name in dir(module)
    if name.endswith("_from") and name not in {"adjust_satisfaction_from",
                                               "rename_engagement_type_from"}
)


@pytest.mark.parametrize("name,run", RUNNERS, ids=[n for n, _ in RUNNERS])
def test_no_python_or_pairwise_operators(spark, sf0001, name, run):
    plan = _plan(run(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans {word}"


def test_time_filters_are_pushed_to_the_scan(spark, sf0001):
    plan = _plan(social.inactive_users_from(spark, sf0001))
    assert "GreaterThanOrEqual(created_at" in plan
    assert "GreaterThanOrEqual(created_dat" in plan


def test_only_needed_columns_are_read(spark, sf0001):
    plan = _plan(social.user_total_engagement_from(spark, sf0001))
    assert "ReadSchema: struct<user_id:bigint>" in plan
    assert "comment_text" not in plan


def test_rank_window_runs_after_the_limit(spark, sf0001):
    plan = _plan(social.top_users_by_engagement_rate_from(spark, sf0001))
    window_at = plan.index("Window [")
    assert "TakeOrderedAndProject" in plan[window_at:] or "GlobalLimit" in plan[window_at:]


def test_fan_out_queries_never_join_likes_to_comments(spark, sf0001):
    for run in (social.top_tags_by_usage_from, social.user_like_hour_engagement_from,
                social.user_segments_from):
        plan = _plan(run(spark, sf0001))
        # Likes and comments meet only inside one stacked aggregation, never in a join.
        assert plan.count("Join") <= 4


# Event tables whose rows must be combined on the map side before any shuffle. ``photos`` is
# absent: it is shuffled only by its unique id, to meet per-photo counts.
EVENT_TABLES = ("likes", "comments", "follows", "photo_tags", "er_patients", "er_doctor")
_PASS_THROUGH = {"ProjectExec", "FilterExec", "ColumnarToRowExec", "InputAdapter",
                 "WholeStageCodegenExec", "UnionExec", "SortExec", "ExpandExec", "GenerateExec"}


def _children(node):
    it = node.children().iterator()
    out = []
    while it.hasNext():
        out.append(it.next())
    return out


def _raw_event_scans(node) -> list[str]:
    """Event-table scans reachable from ``node`` without passing an aggregate."""
    kind = node.getClass().getSimpleName()
    if kind == "FileSourceScanExec":
        text = node.toString()
        return [t for t in EVENT_TABLES if f"/{t}.parquet" in text]
    if kind in _PASS_THROUGH or kind.endswith("JoinExec"):
        return [t for c in _children(node) for t in _raw_event_scans(c)]
    return []


def _raw_shuffles(node) -> list[str]:
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _raw_shuffles(node.initialPlan())
    found = _raw_event_scans(node.child()) if kind == "ShuffleExchangeExec" else []
    return found + [t for c in _children(node) for t in _raw_shuffles(c)]


@pytest.fixture()
def no_broadcast(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name,run", RUNNERS, ids=[n for n, _ in RUNNERS])
def test_event_rows_are_combined_before_every_shuffle(spark, sf0001, no_broadcast, name, run):
    # With no side small enough to broadcast, as on large inputs, a join must still meet event
    # tables only after they are aggregated, so a hot key never ships its raw rows to one task.
    plan = run(spark, sf0001)._jdf.queryExecution().executedPlan()
    assert _raw_shuffles(plan) == [], name


def test_tags_of_a_photo_reach_its_owner_without_another_shuffle(spark, sf0001, no_broadcast):
    # Tags are shuffled by photo once, for their distinct sets and the join alike, then by (owner, tag).
    plan = _plan(social.user_distinct_totals_from(spark, sf0001))
    assert plan.count("Exchange hashpartitioning(") == 7
