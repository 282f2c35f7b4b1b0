"""The inactivity model looks at the past only, and influence equals its exact solution."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import graph, influence, members_together
from cohortlens.plans import inactivity, social
from cohortlens.sources import TableSet

TABLES = ("users", "photos", "likes", "comments")


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    found = TableSet(spark, odd_dir)
    return [found[n] for n in TABLES]


def moments(photos, likes, comments) -> list[tuple]:
    named = [(r.user_id, r.created_dat) for r in photos.collect()]
    named += [(r.user_id, r.created_at) for t in (likes, comments) for r in t.collect()]
    return [(u, at) for u, at in named if u is not None and at is not None]


def test_scores_rank_users_who_become_inactive(tables):
    rows = inactivity.inactivity_risk(*tables).collect()
    events = moments(*tables[1:])
    cutoff = max(at for _, at in events) - dt.timedelta(days=30)
    active = {u for u, at in events if at >= cutoff}
    assert {(r.user_id, r.became_inactive) for r in rows} == {(u.id, u.id not in active) for u in tables[0].collect()}
    gone, stayed = (np.array([r.inactivity_score for r in rows if r.became_inactive is v]) for v in (True, False))
    assert 0 <= min(gone.min(), stayed.min()) and max(gone.max(), stayed.max()) <= 1
    pairs = gone[:, None] - stayed[None, :]
    assert ((pairs > 0) + 0.5 * (pairs == 0)).mean() >= 0.75


def test_later_activity_changes_no_score(tables):
    users, photos, likes, comments = tables
    latest = max(at for _, at in moments(photos, likes, comments))
    cutoff = latest - dt.timedelta(days=30)
    scores = lambda *t: sorted((r.user_id, r.inactivity_score) for r in inactivity.inactivity_risk(*t).collect())
    before = scores(*tables)
    at_cutoff = likes.limit(300).withColumn("created_at", F.lit(cutoff).cast("timestamp_ntz"))
    one_more = comments.limit(1).withColumn("created_at", F.lit(latest).cast("timestamp_ntz"))
    fewer = comments.where(F.col("created_at") < F.lit(cutoff)).unionByName(one_more)
    assert scores(users, photos, likes.unionByName(at_cutoff).repartition(7), fewer) == before


def test_users_without_any_activity_are_scored(tables):
    users, *others = tables
    rows = inactivity.inactivity_risk(users.limit(5), *[t.limit(0) for t in others]).collect()
    assert len(rows) == 5 and all(r.became_inactive and r.inactivity_score is not None for r in rows)
    assert inactivity.inactivity_risk(users.limit(0), *[t.limit(0) for t in others]).isEmpty()


def exact_influence(edges: list[tuple]) -> dict:
    nodes = sorted({n for edge in edges for n in edge})
    at = {n: k for k, n in enumerate(nodes)}
    links = {(at[a], at[b]) for a, b in edges if a != b}
    out = np.bincount([a for a, _ in links], minlength=len(nodes))
    step = np.zeros((len(nodes), len(nodes)))
    for a, b in links:
        step[b, a] = 1 / out[a]
    step[:, out == 0] = 1 / len(nodes)
    values = np.linalg.solve(np.eye(len(nodes)) - 0.85 * step, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, values))


@pytest.mark.parametrize("edges", [
    [(1, 2), (2, 1), (3, 1), (3, 3), (3, 1), (4, 3), (5, 5), (6, 7), (7, 8), (8, 9)],
    [(1, 2), (2, 3), (3, 1)],
    [(1, 1)],
], ids=["mixed", "ring", "alone"])
def test_influence_of_small_networks(spark, edges):
    found = influence(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.influence for r in found} == pytest.approx(exact_influence(edges), rel=1e-3)


def test_influence_of_accounts(spark, sf0001):
    edges = [(r.follower_id, r.followee_id) for r in TableSet(spark, sf0001)["follows"].collect()]
    found = {r.user_id: r.influence for r in social.account_influence_from(spark, sf0001).collect()}
    assert found == pytest.approx(exact_influence(edges), rel=1e-3) and sum(found.values()) == pytest.approx(1)
    assert influence(spark.createDataFrame([], "a long, b long"), "a", "b").isEmpty()


def test_influence_takes_few_steps_with_popular_accounts(spark, monkeypatch):
    rng = np.random.default_rng(4)
    edges = [(int(a), int(b)) for a, b in zip(rng.integers(0, 2000, 9000), 2000 * rng.random(9000) ** 6)]
    edges = [(a, b) for a, b in edges if a > 1] + [(0, 1), (1, 0)]
    written = []
    write = graph.scratch_table
    monkeypatch.setattr(graph, "scratch_table", lambda df, name: written.append(name) or write(df, name))
    found = {r.node: r.influence for r in influence(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == pytest.approx(exact_influence(edges), rel=1e-3)
    assert len(written) <= 36


def test_pairs_of_large_groups(spark):
    rows = [(1, k) for k in range(100)] + [(2, 5), (2, 5), (2, 99), (3, 7)]
    found = {(r.a, r.b): r.groups for r in members_together(spark.createDataFrame(rows, "g int, m int"), "g", "m").collect()}
    assert found == {(a, b): 1 + ((a, b) == (5, 99)) for a in range(100) for b in range(a + 1, 100)}
