"""Per-user and per-tag reports against plain Python over all rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from cohortlens.plans import social
from cohortlens.sources import TableSet


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    tables = TableSet(spark, odd_dir)
    return {n: tables[n].collect() for n in ("users", "photos", "likes", "comments", "follows", "tags", "photo_tags")}


def test_distinct_totals(spark, odd_dir, rows):
    owner = {p.id: p.user_id for p in rows["photos"]}
    liked = Counter(owner[k] for k in {r.photo_id for r in rows["likes"]} & set(owner))
    written = Counter(c.user_id for c in rows["comments"])
    tags = Counter(u for u, _ in {(owner[r.photo_id], r.tag_id) for r in rows["photo_tags"] if r.photo_id in owner})
    expected = sorted((u.id, u.username, liked[u.id], written[u.id], tags[u.id]) for u in rows["users"])
    assert sorted(map(tuple, social.user_distinct_totals_from(spark, odd_dir).collect())) == expected


def test_like_hours(spark, odd_dir, rows):
    hours, written = defaultdict(Counter), Counter(c.user_id for c in rows["comments"])
    for r in rows["likes"]:
        hours[r.user_id][r.created_at.hour if r.created_at else None] += 1
    expected = Counter()
    for u in rows["users"]:
        for hour, n in (hours.get(u.id) or {None: 0}).items():
            c = written[u.id]
            expected[u.id, u.username, hour, n * max(c, 1), max(n, 1) * c] += 1
    assert Counter(map(tuple, social.user_like_hour_engagement_from(spark, odd_dir).collect())) == expected


def test_top_tags(spark, odd_dir, rows):
    likes, comments = (Counter(r.photo_id for r in rows[n]) for n in ("likes", "comments"))
    score = {t.id: [0, 0, 0] for t in rows["tags"]}
    for r in rows["photo_tags"]:
        if r.tag_id in score:
            n, c = likes[r.photo_id], comments[r.photo_id]
            for k, v in enumerate((max(n, 1) * max(c, 1), n * max(c, 1), max(n, 1) * c)):
                score[r.tag_id][k] += v
    best = sorted(((-max(s[0], 1), t) for t, s in score.items()))[:5]
    found = social.top_tags_by_usage_from(spark, odd_dir).collect()
    assert [(-r.usage_count, r.tag_id) for r in found] == best
    assert all([r.likes_photo, r.comments_photo] == score[r.tag_id][1:] for r in found)


@pytest.mark.parametrize("followers, photos, mean", [(50, 5, 30), (0, 0, 0), (3, 1, 2)])
def test_influencers(spark, odd_dir, rows, followers, photos, mean):
    followed = Counter(f.followee_id for f in rows["follows"])
    posts, likes = defaultdict(list), defaultdict(list)
    for r in rows["likes"]:
        likes[r.photo_id].append(r.user_id is not None)
    for p in rows["photos"]:
        posts[p.user_id].append(p.id)
    expected = {}
    for u in rows["users"]:
        counts = [sum(likes[p]) for p in posts[u.id] if p in likes]
        average = sum(counts) / len(counts) if counts else 0
        if followed[u.id] > followers and len(posts[u.id]) > photos and average > mean:
            expected[u.id] = (followed[u.id], len(posts[u.id]), pytest.approx(average, abs=1e-4))
    t = TableSet(spark, odd_dir)
    found = social.influencer_candidates(t["users"], t["photos"], t["likes"], t["comments"], t["follows"], followers, photos, mean)
    assert {r.user_id: (r.total_followers, r.total_photos_posted, r.avg_likes_per_photo) for r in found.collect()} == expected
