"""Photo-sharing network analyses: activity, engagement, tags, follows and segments.

The recurring shape is "count children per key, then attach the counts to a parent". Children
of several tables that share a key are stacked and grouped once (:func:`stack_by_key`), so a
per-user report costs one shuffle of pre-combined partial counts plus one join to ``users``
rather than one join per child table. Per-photo counts are attached to ``photos`` and rolled up to
the owner. Analyses whose reference definition multiplies sibling children (likes x comments of
a photo or a user) use the closed-form count products instead of materialising the product, so
a viral photo with millions of likes never expands into billions of rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import __version__
from cohortlens.functions import EPOCH, hour_of_day, lookback_start, ratio, to_timestamp_ntz
from cohortlens.operators import (
    degree,
    first_match,
    influence,
    members_together,
    rank_top,
    reciprocal_edges,
    reciprocity,
    recode,
    stack_by_key,
    top_k,
)
from cohortlens.sources import TableSet
from cohortlens.sources.layout import at_or_after, at_or_before
from cohortlens.sources.workspace import rewritten_table



def _one() -> Column:
    """The BIGINT literal 1 (built per call: a Column needs an active session)."""
    return F.lit(1).cast("bigint")


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)


def _per_user(users: DataFrame, measures: DataFrame) -> DataFrame:
    """``users`` left-joined to one-row-per-``user_id`` measures, keyed as ``user_id``."""
    joined = users.join(measures, users["id"] == measures["user_id"], "left")
    return joined.drop(measures["user_id"]).withColumnRenamed("id", "user_id")


# Per-photo counts


def photo_counts(
    likes: DataFrame | None = None,
    comments: DataFrame | None = None,
    photo_tags: DataFrame | None = None,
) -> DataFrame:
    """Rows per ``photo_id`` in each given child table, in one grouped shuffle.

    Columns: ``photo_id``, and for each table given ``like_count`` plus ``liker_rows`` (likes with
    a non-null liker), ``comment_count`` or ``tag_count``. Only photo ids that occur in some
    child appear; photos do not need to exist.
    """
    parts, aggs = [], []
    if likes is not None:
        parts.append(likes.select("photo_id", _one().alias("_l"),
                                  F.col("user_id").isNotNull().cast("bigint").alias("_lr")))
        aggs += [F.count("_l").alias("like_count"), F.sum("_lr").alias("liker_rows")]
    if comments is not None:
        parts.append(comments.select("photo_id", _one().alias("_c")))
        aggs.append(F.count("_c").alias("comment_count"))
    if photo_tags is not None:
        parts.append(photo_tags.select("photo_id", _one().alias("_t")))
        aggs.append(F.count("_t").alias("tag_count"))
    return stack_by_key("photo_id", parts).groupBy("photo_id").agg(*aggs)


def _counts(
    counts: DataFrame | None, columns: list[str], build: Callable[[], DataFrame]
) -> DataFrame:
    """Shared per-photo counts (from :func:`photo_counts` over all three children) restricted to
    ``columns``, or counts built for this analysis alone when none are given.

    A job running several analyses computes the counts once and passes them to each, so the
    largest tables are aggregated by photo once per job instead of once per analysis.
    """
    if counts is None:
        return build()
    return counts.select("photo_id", *columns)


def _photo_level(photos: DataFrame, counts: DataFrame) -> DataFrame:
    """Every photo with its zero-filled child counts, plus owner and post time."""
    base = photos.select(F.col("id").alias("photo_id"), "user_id", "created_dat")
    joined = base.join(counts, "photo_id", "left")
    filled = [c for c in counts.columns if c != "photo_id"]
    return joined.select("photo_id", "user_id", "created_dat", *[_zero(c) for c in filled])


def photo_engagement_counts(
    photos: DataFrame, likes: DataFrame, comments: DataFrame, photo_tags: DataFrame,
    *, counts: DataFrame | None = None,
) -> DataFrame:
    """Likes, named likers, comments and tag rows for every photo (0 when none)."""
    level = _photo_level(photos, _counts(
        counts, ["like_count", "liker_rows", "comment_count", "tag_count"],
        lambda: photo_counts(likes, comments, photo_tags)))
    return level.select("photo_id", "user_id", "like_count", "liker_rows", "comment_count",
                        "tag_count")


# Per-user reports


def user_activity_summary(
    users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame
) -> DataFrame:
    """Posts, distinct photos liked and comments written by every user."""
    liked = likes.select("user_id", "photo_id").distinct()
    stacked = stack_by_key("user_id", [
        photos.select("user_id", _one().alias("_p")),
        liked.select("user_id", _one().alias("_l")),
        comments.select("user_id", _one().alias("_c")),
    ])
    measures = stacked.groupBy("user_id").agg(
        F.count("_p").alias("post_count"),
        F.count("_l").alias("like_count"),
        F.count("_c").alias("comment_count"),
    )
    return _per_user(users, measures).select(
        "user_id", "username", _zero("post_count"), _zero("like_count"), _zero("comment_count")
    )


def _owner_engagement(
    photos: DataFrame, likes: DataFrame, comments: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Per owner in ``photos``: posts and likes plus comments received."""
    level = _photo_level(photos, _counts(counts, ["like_count", "comment_count"],
                                         lambda: photo_counts(likes, comments)))
    return level.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.col("like_count") + F.col("comment_count")).alias("received"),
    )


def top_users_by_engagement_rate(
    photos: DataFrame, likes: DataFrame, comments: DataFrame, n: int = 10,
    *, counts: DataFrame | None = None,
) -> DataFrame:
    """Posters with the most likes plus comments received per post, ranked with gaps."""
    owners = _owner_engagement(photos, likes, comments, counts).select(
        "user_id", ratio("received", "posts", 4).alias("engagement_rate")
    )
    ranked = rank_top(owners, n, "engagement_rate", [F.col("user_id").asc()])
    return ranked.select("user_id", "engagement_rate", "rank_pos")


def user_avg_engagement_rate(
    users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame,
    *, counts: DataFrame | None = None,
) -> DataFrame:
    """100 x (likes + comments received) / posts, to 2 places, for every posting user."""
    owners = _owner_engagement(photos, likes, comments, counts)
    joined = users.join(owners, users["id"] == owners["user_id"])
    return joined.select(
        users["id"].alias("user_id"),
        "username",
        ratio(F.col("received") * 100, "posts", 2).alias("avg_engagement_rate"),
    )


def users_who_never_liked(users: DataFrame, likes: DataFrame) -> DataFrame:
    """Users with no likes row; NULL likers and unknown users have no effect."""
    likers = likes.select("user_id").distinct()
    lonely = users.join(likers, users["id"] == likers["user_id"], "left_anti")
    return lonely.select(F.col("id").alias("user_id"), "username")


def user_totals(
    users: DataFrame,
    photos: DataFrame,
    likes: DataFrame,
    comments: DataFrame,
    photo_tags: DataFrame,
    unliked_counts_one: bool = True,
    *,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Likes received, comments written and tag rows on own photos, per user.

    With ``unliked_counts_one`` a photo without likes adds 1 to ``total_likes``, as a
    ``COUNT(*)`` over a left join would; :func:`user_totals_exact` turns it off.
    """
    level = _photo_level(photos, _counts(counts, ["like_count", "tag_count"],
                                         lambda: photo_counts(likes=likes, photo_tags=photo_tags)))
    likes_term = F.greatest("like_count", _one()) if unliked_counts_one else F.col("like_count")
    stacked = stack_by_key("user_id", [
        level.select("user_id", likes_term.alias("_l"), F.col("tag_count").alias("_t")),
        comments.select("user_id", _one().alias("_c")),
    ])
    measures = stacked.groupBy("user_id").agg(
        F.sum("_l").alias("total_likes"),
        F.count("_c").alias("total_comments"),
        F.sum("_t").alias("total_tags"),
    )
    return _per_user(users, measures).select(
        "user_id", "username", _zero("total_likes"), _zero("total_comments"), _zero("total_tags")
    )


def user_totals_exact(
    users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame,
    photo_tags: DataFrame, *, counts: DataFrame | None = None,
) -> DataFrame:
    """As :func:`user_totals`, with true likes received (unliked photos add 0)."""
    return user_totals(users, photos, likes, comments, photo_tags, unliked_counts_one=False,
                       counts=counts)


def user_like_hour_engagement(users: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per user and hour of liking, the row counts of the user's likes x comments product.

    With ``L`` likes in the hour and ``C`` comments overall: ``total_likes = L * max(C, 1)`` and
    ``total_comments = max(L, 1) * C``. A user without likes gets one NULL-hour row.
    """
    hourly = likes.groupBy("user_id", hour_of_day("created_at").alias("engagement_hour")).agg(
        F.count(F.lit(1)).alias("L")
    )
    written = comments.groupBy("user_id").agg(F.count(F.lit(1)).alias("C"))
    joined = users.join(hourly, users["id"] == hourly["user_id"], "left").drop(hourly["user_id"])
    joined = joined.join(written, joined["id"] == written["user_id"], "left").drop(
        written["user_id"]
    )
    L = F.coalesce("L", F.lit(0)).cast("bigint")
    C = F.coalesce("C", F.lit(0)).cast("bigint")
    return joined.select(
        F.col("id").alias("user_id"),
        "username",
        "engagement_hour",
        (L * F.greatest(C, _one())).alias("total_likes"),
        (F.greatest(L, _one()) * C).alias("total_comments"),
    )


def user_distinct_totals(
    users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame,
    photo_tags: DataFrame, *, counts: DataFrame | None = None,
) -> DataFrame:
    """Own photos liked at least once, comments written and distinct tags on own photos."""
    level = _photo_level(photos, _counts(counts, ["like_count"],
                                         lambda: photo_counts(likes=likes)))
    owned_tags = (
        photo_tags.groupBy("photo_id").agg(F.collect_set("tag_id").alias("tags"))
        .join(photos.select(F.col("id").alias("photo_id"), "user_id"), "photo_id")
        .select("user_id", F.explode("tags").alias("tag_id"))
        .distinct()
    )
    stacked = stack_by_key("user_id", [
        level.where(F.col("like_count") > 0).select("user_id", _one().alias("_l")),
        comments.select("user_id", _one().alias("_c")),
        owned_tags.select("user_id", _one().alias("_t")),
    ])
    measures = stacked.groupBy("user_id").agg(
        F.count("_l").alias("total_likes"),
        F.count("_c").alias("total_comments"),
        F.count("_t").alias("total_tags"),
    )
    return _per_user(users, measures).select(
        "user_id", "username", _zero("total_likes"), _zero("total_comments"), _zero("total_tags")
    )


def _given(likes: DataFrame, comments: DataFrame, follows: DataFrame | None = None) -> DataFrame:
    """Per acting user: likes given, comments written and (optionally) follows made."""
    parts = [likes.select("user_id", _one().alias("_l")), comments.select("user_id", _one().alias("_c"))]
    aggs = [F.count("_l").alias("total_likes"), F.count("_c").alias("total_comments")]
    if follows is not None:
        parts.append(follows.select(F.col("follower_id").alias("user_id"), _one().alias("_f")))
        aggs.append(F.count("_f").alias("total_follows"))
    return stack_by_key("user_id", parts).groupBy("user_id").agg(*aggs)


def user_total_engagement(users: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Likes given plus comments written, per user."""
    per_user = _per_user(users, _given(likes, comments))
    total = F.coalesce("total_likes", F.lit(0)) + F.coalesce("total_comments", F.lit(0))
    return per_user.select("user_id", "username", total.cast("bigint").alias("total_engagement"))


def user_loyalty(
    users: DataFrame, likes: DataFrame, comments: DataFrame, follows: DataFrame
) -> DataFrame:
    """Likes given, comments written and accounts followed per user, and their sum."""
    per_user = _per_user(users, _given(likes, comments, follows)).select(
        "user_id", "username", _zero("total_likes"), _zero("total_comments"),
        _zero("total_follows"),
    )
    return per_user.withColumn(
        "total_engagement",
        F.col("total_likes") + F.col("total_comments") + F.col("total_follows"),
    )


def users_with_platform_totals(
    users: DataFrame, likes: DataFrame, comments: DataFrame, follows: DataFrame
) -> DataFrame:
    """Every user with the platform-wide row counts of likes, comments and follows.

    Each total is a scalar subquery: computed once, then attached as a constant.
    """
    totals = {
        "total_likes": likes.agg(F.count(F.lit(1))).scalar(),
        "total_comments": comments.agg(F.count(F.lit(1))).scalar(),
        "total_follows": follows.agg(F.count(F.lit(1))).scalar(),
    }
    shown = users.select(
        F.col("id").alias("user_id"), "username",
        *[v.cast("bigint").alias(k) for k, v in totals.items()],
    )
    return shown.withColumn(
        "total_engagement",
        F.col("total_likes") + F.col("total_comments") + F.col("total_follows"),
    )


def latest_activity_per_user(
    users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame
) -> DataFrame:
    """Latest post, like and comment time of every user; 1970-01-01 when absent."""
    stacked = stack_by_key("user_id", [
        photos.select("user_id", F.col("created_dat").alias("_p")),
        likes.select("user_id", F.col("created_at").alias("_l")),
        comments.select("user_id", F.col("created_at").alias("_c")),
    ])
    measures = stacked.groupBy("user_id").agg(
        F.max("_p").alias("last_post_at"),
        F.max("_l").alias("last_like_at"),
        F.max("_c").alias("last_comment_at"),
    )
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    return _per_user(users, measures).select(
        "user_id",
        *[F.coalesce(c, epoch).alias(c) for c in ("last_post_at", "last_like_at",
                                                   "last_comment_at")],
    )


def inactive_users(
    users: DataFrame,
    photos: DataFrame,
    likes: DataFrame,
    comments: DataFrame,
    days: int = 30,
    as_of: dt.datetime | str | Column | None = None,
) -> DataFrame:
    """Users with no post, like or comment at or after ``as_of`` minus ``days`` x 24 hours.

    ``as_of`` defaults to the current time. Activity after ``as_of`` also counts as active.
    The cutoff folds to a literal, so each filter reaches the Parquet scan, and tables stored
    by event date (:mod:`cohortlens.sources.layout`) also skip every older date partition.
    """
    cutoff = lookback_start(to_timestamp_ntz(as_of), days)
    active = stack_by_key("user_id", [
        photos.where(at_or_after(photos, "created_dat", cutoff)).select("user_id"),
        likes.where(at_or_after(likes, "created_at", cutoff)).select("user_id"),
        comments.where(at_or_after(comments, "created_at", cutoff)).select("user_id"),
    ]).distinct()
    idle = users.join(active, users["id"] == active["user_id"], "left_anti")
    return idle.select("id", "username")


def monthly_active_users(
    users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame
) -> DataFrame:
    """Per calendar month: users of ``users`` who posted, liked or commented, by kind and in all.

    Activity is first reduced to one row per (user, month) with flags for each kind, so the
    per-month counts need no distinct over the raw events; unknown users and NULL times drop.
    """
    def activity(df: DataFrame, ts: str, flag: str) -> DataFrame:
        keep = F.col("user_id").isNotNull() & F.col(ts).isNotNull()
        return df.where(keep).select(
            "user_id",
            F.year(ts).alias("year"),
            F.month(ts).alias("month"),
            F.lit(True).alias(flag),
        )

    stacked = stack_by_key("user_id", [
        activity(photos, "created_dat", "_p"),
        activity(likes, "created_at", "_l"),
        activity(comments, "created_at", "_c"),
    ])
    per_user = stacked.groupBy("user_id", "year", "month").agg(
        F.bool_or(F.coalesce("_p", F.lit(False))).alias("posted"),
        F.bool_or(F.coalesce("_l", F.lit(False))).alias("liked"),
        F.bool_or(F.coalesce("_c", F.lit(False))).alias("commented"),
    )
    known = per_user.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return known.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if("posted").alias("posters"),
        F.count_if("liked").alias("likers"),
        F.count_if("commented").alias("commenters"),
    )


def signup_cohort_retention(
    users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame
) -> DataFrame:
    """Per signup month and months since signup: cohort size, active users and their share.

    A user belongs to the cohort of the calendar month of ``created_at`` and is active in a
    month if they posted, liked or commented in it. One row per (cohort, offset) with at least
    one active user; activity dated before signup gives negative offsets and is kept. Activity
    is first reduced to one row per (user, month) with partial aggregation, so a very active
    account adds at most one row per month to the join with ``users``; the cohort sizes are one
    row per month and join the result after its final grouping.
    """
    def activity(df: DataFrame, ts: str) -> DataFrame:
        keep = F.col("user_id").isNotNull() & F.col(ts).isNotNull()
        return df.where(keep).select("user_id", _month_index(F.col(ts)).alias("month"))

    user_months = (
        activity(photos, "created_dat")
        .unionByName(activity(likes, "created_at"))
        .unionByName(activity(comments, "created_at"))
        .distinct()
    )
    cohorts = users.select(
        F.col("id").alias("user_id"), _month_index(F.col("created_at")).alias("cohort")
    )
    active = (
        user_months.join(cohorts, "user_id")
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since_signup"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(sizes, "cohort").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"),
                    (F.pmod(F.col("cohort"), F.lit(12)) + 1).cast("int"),
                    F.lit(1)).alias("cohort_month"),
        F.col("months_since_signup").cast("int").alias("months_since_signup"),
        "cohort_users",
        "active_users",
        ratio("active_users", "cohort_users", 4).alias("retention"),
    )


def _month_index(ts: Column) -> Column:
    """Months since year 0 of a date or timestamp, so month differences are subtractions."""
    return F.year(ts) * 12 + F.month(ts) - 1


def creator_metrics(
    users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame,
    follows: DataFrame, *, counts: DataFrame | None = None,
) -> DataFrame:
    """For users who post: likes and comments received, and follows rows they made."""
    level = _photo_level(photos, _counts(counts, ["like_count", "comment_count"],
                                         lambda: photo_counts(likes, comments)))
    stacked = stack_by_key("user_id", [
        level.select("user_id", _one().alias("_p"), F.col("like_count").alias("_l"),
                     F.col("comment_count").alias("_c")),
        follows.select(F.col("follower_id").alias("user_id"), _one().alias("_f")),
    ])
    measures = stacked.groupBy("user_id").agg(
        F.count("_p").alias("posts"),
        F.sum("_l").alias("total_likes"),
        F.sum("_c").alias("total_comments"),
        F.count("_f").alias("followings_count"),
    ).where(F.col("posts") > 0)
    joined = users.join(measures, users["id"] == measures["user_id"])
    return joined.select(
        users["id"].alias("user_id"), "username", _zero("total_likes"), _zero("total_comments"),
        _zero("followings_count"),
    )


def _received_and_followers(
    photos: DataFrame, likes: DataFrame, comments: DataFrame, follows: DataFrame,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Per user: posts P, likes L and comments C received, follower rows F, distinct D."""
    level = _photo_level(photos, _counts(counts, ["like_count", "comment_count"],
                                         lambda: photo_counts(likes, comments)))
    pairs = follows.groupBy("followee_id", "follower_id").agg(F.count(F.lit(1)).alias("_r"))
    stacked = stack_by_key("user_id", [
        level.select("user_id", _one().alias("_p"), F.col("like_count").alias("_l"),
                     F.col("comment_count").alias("_c")),
        pairs.select(F.col("followee_id").alias("user_id"), "_r", _one().alias("_d")),
    ])
    return stacked.groupBy("user_id").agg(
        F.count("_p").alias("P"),
        F.sum("_l").alias("L"),
        F.sum("_c").alias("C"),
        F.sum("_r").alias("F"),
        F.count("_d").alias("D"),
    )


def user_segments(
    users: DataFrame,
    photos: DataFrame,
    likes: DataFrame,
    comments: DataFrame,
    follows: DataFrame,
    likes_over: int = 50,
    comments_over: int = 50,
    posts_pivot: int = 5,
    followers_over: int = 100,
    inflate_by_followers: bool = True,
    *,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Label every user by first-match rules on received activity.

    With ``inflate_by_followers`` posts, likes and comments are multiplied by the user's follower
    rows (at least 1), as a join of photos to follows would; :func:`user_segments_exact` does not.
    """
    m = _per_user(users, _received_and_followers(photos, likes, comments, follows, counts))
    P, L, C, Fr, D = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("P", "L", "C", "F", "D"))
    if inflate_by_followers:
        # Products of two counts can exceed BIGINT.
        k = F.greatest(Fr, _one()).cast("decimal(19,0)")
        P, L, C = (c.cast("decimal(19,0)") * k for c in (P, L, C))
    label = first_match(
        [
            ((L > likes_over) & (C > comments_over) & (P > posts_pivot), "Engaged User"),
            (D > followers_over, "Influencer"),
            ((L > likes_over) & (P < posts_pivot), "Content Consumer"),
            ((L == 0) & (C == 0) & (P == 0), "Inactive User"),
        ],
        default="Topic-Specific Enthusiast",
    )
    return m.select("user_id", "username", label.alias("user_segment"))


def user_segments_exact(
    users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame,
    follows: DataFrame, *, counts: DataFrame | None = None, **thresholds: int,
) -> DataFrame:
    """:func:`user_segments` on true received activity, with no follower multiplier."""
    return user_segments(users, photos, likes, comments, follows, inflate_by_followers=False,
                         counts=counts, **thresholds)


def influencer_candidates(
    users: DataFrame,
    photos: DataFrame,
    likes: DataFrame,
    comments: DataFrame,
    follows: DataFrame,
    followers_over: int = 50,
    photos_over: int = 5,
    avg_likes_over: int = 30,
    *,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Users strictly above follower, post and mean-likes thresholds.

    Means cover only photos with at least one like (or comment) row; likes count non-null likers.
    Last activity is the latest own post, else the signup time.
    """
    level = _photo_level(photos, _counts(counts, ["like_count", "liker_rows", "comment_count"],
                                         lambda: photo_counts(likes, comments)))
    liked = F.col("like_count") > 0
    commented = F.col("comment_count") > 0
    stacked = stack_by_key("user_id", [
        level.select(
            "user_id",
            _one().alias("_p"),
            F.when(liked, F.col("liker_rows")).alias("_lr"),
            F.when(commented, F.col("comment_count")).alias("_cc"),
            F.col("created_dat").alias("_t"),
        ),
        follows.select(F.col("followee_id").alias("user_id"), _one().alias("_f")),
    ])
    measures = stacked.groupBy("user_id").agg(
        F.count("_f").alias("total_followers"),
        F.count("_p").alias("total_photos_posted"),
        F.sum("_lr").alias("_lr_sum"), F.count("_lr").alias("_lr_n"),
        F.sum("_cc").alias("_cc_sum"), F.count("_cc").alias("_cc_n"),
        F.max("_t").alias("_last_post"),
    )
    joined = _per_user(users, measures)
    scored = joined.select(
        "user_id",
        "username",
        _zero("total_followers"),
        _zero("total_photos_posted"),
        F.coalesce(ratio("_lr_sum", "_lr_n", 4), F.lit(0.0)).alias("avg_likes_per_photo"),
        F.coalesce(ratio("_cc_sum", "_cc_n", 4), F.lit(0.0)).alias("avg_comments_per_photo"),
        F.coalesce("_last_post", "created_at").alias("last_activity_date"),
    )
    return scored.where(
        (F.col("total_followers") > followers_over)
        & (F.col("total_photos_posted") > photos_over)
        & (F.col("avg_likes_per_photo") > avg_likes_over)
    )


def user_profile_rollup(
    users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame,
    follows: DataFrame, *, counts: DataFrame | None = None,
) -> DataFrame:
    """One row per user: posts, activity given and received, follower edges and last post."""
    level = _photo_level(photos, _counts(counts, ["like_count", "comment_count"],
                                         lambda: photo_counts(likes, comments)))
    stacked = stack_by_key("user_id", [
        level.select("user_id", _one().alias("_p"), F.col("like_count").alias("_lr"),
                     F.col("comment_count").alias("_cr"), F.col("created_dat").alias("_t")),
        likes.select("user_id", _one().alias("_lg")),
        comments.select("user_id", _one().alias("_cg")),
        follows.select(F.col("followee_id").alias("user_id"), _one().alias("_fr")),
        follows.select(F.col("follower_id").alias("user_id"), _one().alias("_fg")),
    ])
    measures = stacked.groupBy("user_id").agg(
        F.count("_p").alias("post_count"),
        F.sum("_lr").alias("likes_received"),
        F.sum("_cr").alias("comments_received"),
        F.count("_lg").alias("likes_given"),
        F.count("_cg").alias("comments_given"),
        F.count("_fr").alias("follower_rows"),
        F.count("_fg").alias("following_rows"),
        F.max("_t").alias("last_post_at"),
    )
    counts = ["post_count", "likes_received", "comments_received", "likes_given",
              "comments_given", "follower_rows", "following_rows"]
    return _per_user(users, measures).select(
        "user_id", "username", *[_zero(c) for c in counts], "last_post_at"
    )


# Hour-of-day profiles


def user_hourly_engagement(
    users: DataFrame,
    likes: DataFrame,
    comments: DataFrame,
    since: Column | None = None,
    until: Column | None = None,
) -> DataFrame:
    """Likes given and comments written per user and hour of day (all days folded together).

    ``since`` and ``until`` optionally bound ``created_at`` (both ends included).
    """
    def events(df: DataFrame, flag: str) -> DataFrame:
        ts = F.col("created_at")
        keep = ts.isNotNull() & F.col("user_id").isNotNull()
        if since is not None:
            keep = keep & at_or_after(df, "created_at", since)
        if until is not None:
            keep = keep & at_or_before(df, "created_at", until)
        return df.where(keep).select("user_id", hour_of_day(ts).alias("engagement_hour"),
                                     _one().alias(flag))

    stacked = stack_by_key("user_id", [events(likes, "_l"), events(comments, "_c")])
    hourly = stacked.groupBy("user_id", "engagement_hour").agg(
        F.count("_l").alias("total_likes"), F.count("_c").alias("total_comments")
    )
    joined = users.join(hourly, users["id"] == hourly["user_id"])
    return joined.select(users["id"].alias("user_id"), "username", "engagement_hour",
                         "total_likes", "total_comments")


def post_hour_engagement(
    photos: DataFrame, likes: DataFrame, comments: DataFrame,
    *, counts: DataFrame | None = None,
) -> DataFrame:
    """Per hour of day of posting: photos posted, likes and comments they drew, and means.

    Every photo counts once in the hour of its ``created_dat`` (all days folded together), with
    zero likes or comments when it has none; likes and comments on unknown photos are ignored.
    Means are per photo, to 2 places. Per-photo counts are joined to ``photos`` and then grouped
    by at most 24 hours with partial aggregation, so a viral photo adds one row, not its likes.
    """
    level = _photo_level(photos, _counts(counts, ["like_count", "comment_count"],
                                         lambda: photo_counts(likes, comments)))
    hourly = level.groupBy(hour_of_day("created_dat").alias("post_hour")).agg(
        F.count(F.lit(1)).alias("photos"),
        F.sum("like_count").alias("total_likes"),
        F.sum("comment_count").alias("total_comments"),
    )
    return hourly.select(
        "post_hour", "photos", "total_likes", "total_comments",
        ratio("total_likes", "photos", 2).alias("avg_likes_per_photo"),
        ratio("total_comments", "photos", 2).alias("avg_comments_per_photo"),
    )


def recent_hourly_engagement(
    users: DataFrame,
    likes: DataFrame,
    comments: DataFrame,
    as_of: dt.datetime | str | Column,
    days: int = 30,
) -> DataFrame:
    """:func:`user_hourly_engagement` over ``[as_of - days x 24h, as_of]``."""
    end = to_timestamp_ntz(as_of)
    return user_hourly_engagement(users, likes, comments, since=lookback_start(end, days),
                                  until=end)


def latest_event_time(likes: DataFrame, comments: DataFrame) -> dt.datetime | None:
    """The latest like or comment time: one scalar, used as a data-derived ``as_of``."""
    times = likes.select("created_at").unionByName(comments.select("created_at"))
    return times.agg(F.max("created_at")).first()[0]


def engagement_hours_union(likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct (user, hour of day) pairs with a like or a comment (users is not read)."""
    def pairs(df: DataFrame) -> DataFrame:
        keep = F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
        return df.where(keep).select("user_id", hour_of_day("created_at").alias("engagement_hour"))

    return pairs(likes).unionByName(pairs(comments)).distinct()


# Follow graph


def follower_counts(follows: DataFrame) -> DataFrame:
    """In-degree of every followed account: edge rows and distinct followers."""
    return degree(follows, "followee_id", "follower_id", "follower_rows", "distinct_followers")


def following_counts(follows: DataFrame) -> DataFrame:
    """Out-degree of every following account: edge rows and distinct followees."""
    return degree(follows, "follower_id", "followee_id", "following_rows", "distinct_followees")


def most_followed_users(follows: DataFrame, n: int = 1) -> DataFrame:
    """Accounts with the most follower edges; ties go to the smaller id."""
    counts = degree(follows, "followee_id", "follower_id", "followers_count")
    return top_k(counts, n, [F.col("followers_count").desc(), F.col("user_id").asc()])


def most_following_users(follows: DataFrame, n: int = 1) -> DataFrame:
    """Accounts that follow the most others, counted in edges; ties go to the smaller id."""
    counts = degree(follows, "follower_id", "followee_id", "followings_count")
    return top_k(counts, n, [F.col("followings_count").desc(), F.col("user_id").asc()])


def mutual_follows(follows: DataFrame) -> DataFrame:
    """Follow edge rows whose reverse edge exists, multiplied as a self-join would."""
    return reciprocal_edges(follows, "follower_id", "followee_id")


# Tags


def follow_back_rates(follows: DataFrame) -> DataFrame:
    """Per account that follows others: accounts followed, how many follow back, and the share.

    Repeated follow rows count once and self-follows not at all; ``follow_back_share`` is to 4
    places. Follower ids are reported as they appear, known account or not.
    """
    rates = reciprocity(follows, "follower_id", "followee_id")
    return rates.select(
        "user_id",
        F.col("out_degree").alias("followings"),
        F.col("reciprocated").alias("followed_back"),
        ratio("reciprocated", "out_degree", 4).alias("follow_back_share"),
    )


def avg_tags_per_post(photo_tags: DataFrame) -> DataFrame:
    """Mean tag rows per tagged photo, to 4 places; one row, NULL on empty input."""
    return photo_tags.agg(
        ratio(F.count(F.lit(1)), F.count_distinct("photo_id"), 4).alias("avg_tags_per_post")
    )


def avg_tags_per_photo_all(
    photos: DataFrame, photo_tags: DataFrame, *, counts: DataFrame | None = None
) -> DataFrame:
    """Mean tag rows over all photos, untagged ones counting zero; one row."""
    level = _photo_level(photos, _counts(counts, ["tag_count"],
                                         lambda: photo_counts(photo_tags=photo_tags)))
    return level.agg(
        ratio(F.sum("tag_count"), F.count(F.lit(1)), 4).alias("avg_tags_per_post")
    )


def _tag_photo_pairs(photo_tags: DataFrame, counts: DataFrame) -> DataFrame:
    """Bridge rows grouped to (tag, photo) with their repeat count ``r`` and photo counts.

    Grouping before the join means a repeated pair joins once; the photo's counts default to 0.
    """
    pairs = photo_tags.groupBy("tag_id", "photo_id").agg(F.count(F.lit(1)).alias("r"))
    joined = pairs.join(counts, "photo_id", "left")
    filled = [c for c in counts.columns if c != "photo_id"]
    return joined.select("tag_id", "photo_id", "r", *[_zero(c) for c in filled])


def _per_tag(tags: DataFrame, measures: DataFrame, defaults: dict[str, int],
             kind: str = "bigint") -> DataFrame:
    joined = tags.join(measures, tags["id"] == measures["tag_id"], "left").drop(
        measures["tag_id"]
    )
    return joined.select(
        F.col("id").alias("tag_id"),
        "tag_name",
        *[F.coalesce(c, F.lit(v)).cast(kind).alias(c) for c, v in defaults.items()],
    )


def tag_monthly_usage(tags: DataFrame, photo_tags: DataFrame, photos: DataFrame) -> DataFrame:
    """Per tag and calendar month of posting: tagged photos and bridge rows.

    Months come from the photo's ``created_dat``, so bridge rows of unknown photos have no month
    and are left out; tag ids absent from ``tags`` are kept with a NULL name. Bridge rows are
    grouped to (tag, photo) before meeting ``photos`` on its unique id, and the monthly counts
    are pre-combined per partition, so the most used tag never sends its rows to one task.
    """
    pairs = photo_tags.groupBy("tag_id", "photo_id").agg(F.count(F.lit(1)).alias("r"))
    posted = photos.select(F.col("id").alias("photo_id"), "created_dat")
    monthly = (
        pairs.join(posted, "photo_id")
        .groupBy("tag_id", F.year("created_dat").alias("year"),
                 F.month("created_dat").alias("month"))
        .agg(F.count(F.lit(1)).alias("photos"), F.sum("r").alias("tag_rows"))
    )
    names = tags.select(F.col("id").alias("tag_id"), "tag_name")
    return monthly.join(names, "tag_id", "left").select(
        "tag_id", "tag_name", "year", "month", "photos", "tag_rows"
    )


def tag_scorecard(
    tags: DataFrame, photo_tags: DataFrame, likes: DataFrame, comments: DataFrame,
    *, counts: DataFrame | None = None,
) -> DataFrame:
    """Per tag: bridge rows, distinct photos, and likes and comments on its photos."""
    pairs = _tag_photo_pairs(photo_tags, _counts(counts, ["like_count", "comment_count"],
                                                 lambda: photo_counts(likes, comments)))
    measures = pairs.groupBy("tag_id").agg(
        F.sum("r").alias("usage_count"),
        F.count(F.lit(1)).alias("photo_count"),
        F.sum(F.col("r") * F.col("like_count")).alias("likes_photo"),
        F.sum(F.col("r") * F.col("comment_count")).alias("comments_photo"),
    )
    return _per_tag(tags, measures, {"usage_count": 0, "photo_count": 0, "likes_photo": 0,
                                     "comments_photo": 0})


def top_tags_by_usage(
    tags: DataFrame, photo_tags: DataFrame, likes: DataFrame, comments: DataFrame, n: int = 5,
    *, counts: DataFrame | None = None,
) -> DataFrame:
    """Tags by the row count of their bridge rows x likes x comments product.

    Per bridge row with ``L`` likes and ``C`` comments on its photo: usage ``max(L,1) max(C,1)``,
    likes ``L max(C,1)``, comments ``max(L,1) C``; an unused tag scores (1, 0, 0). Tags are ranked by
    their exact usage; a count beyond BIGINT is shown as the largest BIGINT.
    """
    pairs = _tag_photo_pairs(photo_tags, _counts(counts, ["like_count", "comment_count"],
                                                 lambda: photo_counts(likes, comments)))
    L, C, r = (F.col(c).cast("decimal(12,0)") for c in ("like_count", "comment_count", "r"))
    measures = pairs.groupBy("tag_id").agg(
        F.sum(r * F.greatest(L, _one()) * F.greatest(C, _one())).alias("usage_count"),
        F.sum(r * L * F.greatest(C, _one())).alias("likes_photo"),
        F.sum(r * F.greatest(L, _one()) * C).alias("comments_photo"),
    )
    scored = _per_tag(tags, measures, {"usage_count": 1, "likes_photo": 0, "comments_photo": 0},
                      "decimal(38,0)")
    top = top_k(scored, n, [F.col("usage_count").desc(), F.col("tag_id").asc()])
    most = F.lit(2**63 - 1).cast("decimal(38,0)")
    return top.withColumns({c: F.least(c, most).cast("bigint")
                            for c in ("usage_count", "likes_photo", "comments_photo")})


def top_tags_exact(
    tags: DataFrame, photo_tags: DataFrame, likes: DataFrame, comments: DataFrame, n: int = 5,
    *, counts: DataFrame | None = None,
) -> DataFrame:
    """Tags by bridge rows plus likes plus comments on their photos."""
    card = tag_scorecard(tags, photo_tags, likes, comments, counts=counts)
    total = F.col("usage_count") + F.col("likes_photo") + F.col("comments_photo")
    ranked = top_k(card, n, [total.desc(), F.col("tag_id").asc()])
    return ranked.select("tag_id", "tag_name", "usage_count", "likes_photo", "comments_photo")


def top_tags_by_avg_likes(
    photo_tags: DataFrame, tags: DataFrame, photos: DataFrame, likes: DataFrame, n: int = 10,
    *, counts: DataFrame | None = None,
) -> DataFrame:
    """Tags whose liked, existing photos get the most likes on average (to 4 places)."""
    liked = _counts(counts, ["like_count"], lambda: photo_counts(likes=likes)).where(
        F.col("like_count") > 0
    )
    existing = photos.select(F.col("id").alias("photo_id"))
    pairs = (
        photo_tags.groupBy("tag_id", "photo_id").agg(F.count(F.lit(1)).alias("r"))
        .join(liked, "photo_id")
        .join(existing, "photo_id", "left_semi")
    )
    measures = pairs.groupBy("tag_id").agg(
        F.sum(F.col("r") * F.col("like_count")).alias("likes"), F.sum("r").alias("rows")
    )
    joined = tags.join(measures, tags["id"] == measures["tag_id"])
    scored = joined.select("tag_id", "tag_name", ratio("likes", "rows", 4).alias("avg_likes"))
    ranked = top_k(scored, n, [F.col("avg_likes").desc(), F.col("tag_id").asc()])
    return ranked.select("tag_name", "avg_likes")


# Interaction log


def engagement_type_mix(user_interactions: DataFrame) -> DataFrame:
    """Per engagement type as stored: interactions, distinct users, and share of all interactions.

    Types are compared exactly ('Like' and 'like' differ; NULL is a type of its own), which is
    what the recode of :func:`rename_engagement_type` acts on. ``interaction_share`` is to 4
    places, over all rows of the log; the total is a scalar subquery, not a join.
    """
    per_type = user_interactions.groupBy("engagement_type").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_distinct("user_id").alias("users"),
    )
    total = user_interactions.agg(F.count(F.lit(1))).scalar()
    return per_type.select(
        "engagement_type", "interactions", "users",
        ratio("interactions", total, 4).alias("interaction_share"),
    )


def account_influence(follows: DataFrame) -> DataFrame:
    """Influence of every account in the follow network; all values add up to 1.

    A follow weighs more if the follower is influential, and less if that account follows many others.
    """
    return influence(follows, "follower_id", "followee_id").select(F.col("node").alias("user_id"), "influence")


def hashtag_pairs(tags: DataFrame, photo_tags: DataFrame) -> DataFrame:
    """Hashtags used on one photo: how many photos, which share of each tag's, and how much more often
    than by chance (``lift``). Tags missing from ``tags`` are left out."""
    used = photo_tags.select("photo_id", "tag_id").distinct()
    used = used.join(tags.select(F.col("id").alias("tag_id")), "tag_id", "left_semi")
    per_tag = used.groupBy("tag_id").agg(F.count(F.lit(1)).alias("photos"))
    of = lambda side: per_tag.select(F.col("tag_id").alias(f"tag_{side}"), F.col("photos").cast("double").alias(f"photos_{side}"))
    photos = used.agg(F.count_distinct("photo_id")).scalar()
    both = members_together(used, "photo_id", "tag_id").select(F.col("a").alias("tag_a"), F.col("b").alias("tag_b"), F.col("groups").alias("photos_both"))
    return both.join(of("a"), "tag_a").join(of("b"), "tag_b").select(
        "tag_a", "tag_b", "photos_both",
        (F.col("photos_both") / F.col("photos_a")).alias("share_of_a"),
        (F.col("photos_both") / F.col("photos_b")).alias("share_of_b"),
        (F.col("photos_both") * photos / (F.col("photos_a") * F.col("photos_b"))).alias("lift"),
    )


# Engagement-type rewrite


def rename_engagement_type(
    user_interactions: DataFrame, old: str = "Like", new: str = "Heart"
) -> DataFrame:
    """Replace one exact engagement type; every other value, NULL and column stay."""
    return recode(user_interactions, "engagement_type", old, new)


# Runners: load the checked tables of one data set and run an analysis.

def _t(spark: SparkSession, location: str) -> TableSet:
    return TableSet(spark, location)


def photo_engagement_counts_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return photo_engagement_counts(t["photos"], t["likes"], t["comments"], t["photo_tags"])


def user_activity_summary_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return user_activity_summary(t["users"], t["photos"], t["likes"], t["comments"])


def top_users_by_engagement_rate_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return top_users_by_engagement_rate(t["photos"], t["likes"], t["comments"])


def user_avg_engagement_rate_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return user_avg_engagement_rate(t["users"], t["photos"], t["likes"], t["comments"])


def users_who_never_liked_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return users_who_never_liked(t["users"], t["likes"])


def user_totals_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return user_totals(t["users"], t["photos"], t["likes"], t["comments"], t["photo_tags"])


def user_totals_exact_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return user_totals_exact(t["users"], t["photos"], t["likes"], t["comments"], t["photo_tags"])


def user_like_hour_engagement_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return user_like_hour_engagement(t["users"], t["likes"], t["comments"])


def user_distinct_totals_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return user_distinct_totals(t["users"], t["photos"], t["likes"], t["comments"],
                                t["photo_tags"])


def user_total_engagement_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return user_total_engagement(t["users"], t["likes"], t["comments"])


def user_loyalty_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return user_loyalty(t["users"], t["likes"], t["comments"], t["follows"])


def tag_monthly_usage_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return tag_monthly_usage(t["tags"], t["photo_tags"], t["photos"])


def engagement_type_mix_from(spark: SparkSession, location: str) -> DataFrame:
    return engagement_type_mix(_t(spark, location)["user_interactions"])


def users_with_platform_totals_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return users_with_platform_totals(t["users"], t["likes"], t["comments"], t["follows"])


def latest_activity_per_user_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return latest_activity_per_user(t["users"], t["photos"], t["likes"], t["comments"])


def inactive_users_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return inactive_users(t["users"], t["photos"], t["likes"], t["comments"])


def monthly_active_users_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return monthly_active_users(t["users"], t["photos"], t["likes"], t["comments"])


def signup_cohort_retention_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return signup_cohort_retention(t["users"], t["photos"], t["likes"], t["comments"])


def creator_metrics_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return creator_metrics(t["users"], t["photos"], t["likes"], t["comments"], t["follows"])


def user_segments_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return user_segments(t["users"], t["photos"], t["likes"], t["comments"], t["follows"])


def user_segments_exact_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return user_segments_exact(t["users"], t["photos"], t["likes"], t["comments"], t["follows"])


def influencer_candidates_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return influencer_candidates(t["users"], t["photos"], t["likes"], t["comments"],
                                 t["follows"])


def user_profile_rollup_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return user_profile_rollup(t["users"], t["photos"], t["likes"], t["comments"], t["follows"])


def user_hourly_engagement_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return user_hourly_engagement(t["users"], t["likes"], t["comments"])


def post_hour_engagement_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return post_hour_engagement(t["photos"], t["likes"], t["comments"])


def recent_hourly_engagement_from(spark: SparkSession, location: str) -> DataFrame:
    """The last 30 days before the data set's latest like or comment."""
    t = _t(spark, location)
    as_of = latest_event_time(t["likes"], t["comments"])
    return recent_hourly_engagement(t["users"], t["likes"], t["comments"], as_of=as_of)


def engagement_hours_union_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return engagement_hours_union(t["likes"], t["comments"])


def follower_counts_from(spark: SparkSession, location: str) -> DataFrame:
    return follower_counts(_t(spark, location)["follows"])


def following_counts_from(spark: SparkSession, location: str) -> DataFrame:
    return following_counts(_t(spark, location)["follows"])


def account_influence_from(spark: SparkSession, location: str) -> DataFrame:
    return account_influence(_t(spark, location)["follows"])


def hashtag_pairs_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return hashtag_pairs(t["tags"], t["photo_tags"])


def follow_back_rates_from(spark: SparkSession, location: str) -> DataFrame:
    return follow_back_rates(_t(spark, location)["follows"])


def most_followed_users_from(spark: SparkSession, location: str) -> DataFrame:
    return most_followed_users(_t(spark, location)["follows"])


def most_following_users_from(spark: SparkSession, location: str) -> DataFrame:
    return most_following_users(_t(spark, location)["follows"])


def mutual_follows_from(spark: SparkSession, location: str) -> DataFrame:
    return mutual_follows(_t(spark, location)["follows"])


def avg_tags_per_post_from(spark: SparkSession, location: str) -> DataFrame:
    return avg_tags_per_post(_t(spark, location)["photo_tags"])


def avg_tags_per_photo_all_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return avg_tags_per_photo_all(t["photos"], t["photo_tags"])


def tag_scorecard_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return tag_scorecard(t["tags"], t["photo_tags"], t["likes"], t["comments"])


def top_tags_by_usage_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return top_tags_by_usage(t["tags"], t["photo_tags"], t["likes"], t["comments"])


def top_tags_exact_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return top_tags_exact(t["tags"], t["photo_tags"], t["likes"], t["comments"])


def top_tags_by_avg_likes_from(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return top_tags_by_avg_likes(t["photo_tags"], t["tags"], t["photos"], t["likes"])


def write_renamed_engagement_type(spark: SparkSession, location: str, **params: str) -> str:
    """Path of the recoded interactions, written as a new table once per state of the source files."""
    tables = _t(spark, location)
    return rewritten_table(
        spark, tables.path("user_interactions"), "rename_engagement_type", {**params, "library": __version__},
        lambda: rename_engagement_type(tables["user_interactions"], **params),
    )


def rename_engagement_type_from(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(write_renamed_engagement_type(spark, location))
