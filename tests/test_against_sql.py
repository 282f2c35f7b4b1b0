"""Every analysis that has reference SQL equals it on DuckDB, on two small data sets.

The SQL states each result the direct way (fan-out joins, correlated subqueries); the Spark
plans use pre-aggregation and count products instead, so agreement checks those rewrites.
"""

from __future__ import annotations

from importlib import resources

import pytest

from cohortlens.plans import campaigns, data_quality, hospital, reference_sql, social
from cohortlens.sources import load_table_set
from helpers import assert_same, duck

ORDERED = {
    "top_revenue_doctors", "top_users_by_engagement_rate", "most_followed_users",
    "most_following_users", "top_tags_by_avg_likes", "top_tags_by_usage", "top_tags_exact",
}

NAMES = sorted(
    p.name[:-4] for p in resources.files("cohortlens.plans").iterdir() if p.name.endswith(".sql")
)


def runner(name: str):
    if name == "load_table_set":
        return load_table_set
    if name == "dangling_references":
        return data_quality.dangling_references_job
    for module in (hospital, social, campaigns):
        fn = getattr(module, f"{name}_from", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf0001, odd_dir, name, dataset):
    folder = odd_dir if dataset == "odd" else sf0001
    df = runner(name)(spark, folder)
    assert_same(df, duck(folder), reference_sql(name), ordered=name in ORDERED)
