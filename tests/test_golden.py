"""Small hand-built cases with worked answers for the edge cases each analysis must get right."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cohortlens.functions import ratio
from cohortlens.operators import rank_top
from cohortlens.plans import campaigns, hospital, social

T = dt.datetime


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(201, 200), (1, 3), (-1005, 1000), (5, 0), (None, 4), (23 * 100, 160)], "n long, d long"
    )
    got = [r[0] for r in df.select(ratio("n", "d", 2)).collect()]
    assert got == [1.01, 0.33, -1.01, None, None, 14.38]


def test_top_revenue_doctors_breaks_ties_by_fewer_patients(spark):
    er_doctor = spark.createDataFrame(
        [
            (1, "Dr. A", "x", Decimal("100.00")),
            (2, "Dr. A", "x", Decimal("100.00")),
            (3, "Dr. B", "x", Decimal("200.00")),
            (3, "Dr. B", "x", None),
            (4, "Dr. C", "x", None),
            (5, "Dr. D", "x", Decimal("50.00")),
        ],
        "patient_id long, doctor_name string, department_referral string, total_bill decimal(18,2)",
    )
    got = hospital.top_revenue_doctors(er_doctor, n=4).collect()
    assert [(r.doctor_name, r.patient_count, r.total_revenue) for r in got] == [
        ("Dr. B", 1, Decimal("200.00")),
        ("Dr. A", 2, Decimal("200.00")),
        ("Dr. D", 1, Decimal("50.00")),
        ("Dr. C", 1, None),
    ]


def _visits(spark, rows):
    return spark.createDataFrame(
        rows,
        "patient_id long, visit_date date, department_referral string, patient_gender string, "
        "patient_race string, patient_waittime int, patient_sat_score int",
    )


def test_falling_wait_steps_over_missing_months_but_calendar_does_not(spark):
    d = dt.date
    rows = [
        # 'A': Nov 2022 = 30, Dec 2022 = 20, Feb 2023 = 10 (January missing).
        (1, d(2022, 11, 3), "A", "Male", "x", 30, None),
        (2, d(2022, 12, 3), "A", "Male", "x", 20, None),
        (3, d(2023, 2, 3), "A", "Male", "x", 10, None),
        # 'B': Dec 2022 = 30, Jan 2023 = 20, Feb 2023 = 10, across the year boundary.
        (4, d(2022, 12, 1), "B", "Male", "x", 30, None),
        (5, d(2023, 1, 1), "B", "Male", "x", 20, None),
        (6, d(2023, 2, 1), "B", "Male", "x", 10, None),
        # 'C': equal means never count as falling.
        (7, d(2023, 1, 1), "C", "Male", "x", 20, None),
        (8, d(2023, 2, 1), "C", "Male", "x", 20, None),
        (9, d(2023, 3, 1), "C", "Male", "x", 10, None),
        # NULL department with a month of only NULL waits in the middle.
        (10, d(2023, 1, 1), None, "Male", "x", 30, None),
        (11, d(2023, 2, 1), None, "Male", "x", None, None),
        (12, d(2023, 3, 1), None, "Male", "x", 10, None),
        # 'D': only two months.
        (13, d(2023, 1, 1), "D", "Male", "x", 30, None),
        (14, d(2023, 2, 1), "D", "Male", "x", 10, None),
    ]
    visits = _visits(spark, rows)
    observed = {r[0] for r in hospital.departments_with_falling_wait(visits).collect()}
    calendar = {r[0] for r in hospital.departments_with_falling_wait_calendar(visits).collect()}
    assert observed == {"A", "B"}
    assert calendar == {"B"}


def test_adjust_satisfaction_edges(spark):
    d = dt.date(2023, 1, 1)
    visits = _visits(spark, [
        (1, d, "General Practice", "Male", "x", 31, 5),
        (2, d, "General Practice", "Male", "x", 45, 9),
        (3, d, "General Practice", "Male", "x", 30, 5),
        (4, d, "General Practice", "Male", "x", 50, None),
        (5, d, "General Practice", "Male", "x", None, 5),
        (6, d, "general practice", "Male", "x", 50, 5),
        (7, d, "General Practice ", "Male", "x", 50, 5),
        (8, d, "General Practice", "Male", "x", 50, 10),
    ])
    once = hospital.adjust_satisfaction(visits)
    assert once.schema == visits.schema
    assert [r.patient_sat_score for r in once.orderBy("patient_id").collect()] == [
        7, 10, 5, None, 5, 5, 5, 10
    ]
    twice = hospital.adjust_satisfaction(once)
    assert [r.patient_sat_score for r in twice.orderBy("patient_id").collect()][0] == 9


def test_doctor_pairs_multiply_repeats(spark):
    er_doctor = spark.createDataFrame(
        [(1, "Dr. A", "GP", Decimal("10.00")), (1, "Dr. A", "GP", Decimal("10.00")),
         (2, "Dr. A", "GP", Decimal("5.00")), (3, "Dr. B", "Ortho", Decimal("7.00")),
         (9, "Dr. C", "GP", Decimal("1.00"))],
        "patient_id long, doctor_name string, department_referral string, total_bill decimal(18,2)",
    )
    d = dt.date(2023, 1, 1)
    visits = _visits(spark, [
        (1, d, "GP", "Male", "mestizo", 10, 8), (1, d, "GP", "Male", "Mestizo", 10, None),
        (2, d, "GP", "Female", None, 10, 6), (3, d, "GP", "NC", None, 10, None),
    ])
    g = {r.doctor_name: r for r in hospital.doctor_gender_ratio(er_doctor, visits).collect()}
    # Patient 1: 2 encounters x 2 visits = 4 male pairs; patient 2: one female pair.
    assert (g["Dr. A"].male_count, g["Dr. A"].female_count, g["Dr. A"].male_female_ratio) == (
        4, 1, 4.0)
    assert (g["Dr. B"].male_count, g["Dr. B"].female_count, g["Dr. B"].male_female_ratio) == (
        0, 0, None)
    assert "Dr. C" not in g
    s = {r.doctor_name: r.avg_satisfaction
         for r in hospital.doctor_satisfaction(er_doctor, visits).collect()}
    # Scores over pairs: 8, 8 (patient 1 twice) and 6: mean 7.33.
    assert s == {"Dr. A": 7.33, "Dr. B": None}
    races = {r.doctor_name: r.race_diversity
             for r in hospital.doctor_race_diversity(er_doctor, visits).collect()}
    assert races == {"Dr. A": 2, "Dr. B": 0}
    bills = {r.department_referral: r.male_female_bill_ratio
             for r in hospital.department_bill_gender_ratio(er_doctor, visits).collect()}
    # GP: male bills 4 x 10 = 40, female 5: ratio 8; Ortho has only an 'NC' pair.
    assert bills == {"GP": 8.0, "Ortho": None}


def _follows(spark, edges):
    return spark.createDataFrame(edges, "follower_id long, followee_id long")


def test_mutual_follows_multiplies_repeats_and_matches_self_follows(spark):
    edges = [(1, 2), (1, 2), (2, 1), (2, 1), (2, 1), (3, 3), (3, 3), (4, 5), (6, 7), (7, 6)]
    got = sorted(tuple(r) for r in social.mutual_follows(_follows(spark, edges)).collect())
    expected = sorted(
        [(a["follower_id"], a["followee_id"])
         for a in [dict(follower_id=x, followee_id=y) for x, y in edges]
         for b in [dict(follower_id=x, followee_id=y) for x, y in edges]
         if a["follower_id"] == b["followee_id"] and a["followee_id"] == b["follower_id"]]
    )
    assert got == expected
    assert got.count((1, 2)) == 6 and got.count((3, 3)) == 4


def test_top_users_rank_keeps_ties_and_gaps(spark):
    photos = spark.createDataFrame(
        [(i, u, T(2023, 1, 1)) for i, u in [(1, 10), (2, 20), (3, 30), (4, 40)]],
        "id long, user_id long, created_dat timestamp_ntz",
    )
    likes = spark.createDataFrame(
        [(None, 1, None)] * 3 + [(7, 2, None)] * 3 + [(7, 3, None)] * 1,
        "user_id long, photo_id long, created_at timestamp_ntz",
    )
    comments = spark.createDataFrame([], "id long, user_id long, photo_id long, "
                                         "created_at timestamp_ntz")
    got = [tuple(r) for r in social.top_users_by_engagement_rate(photos, likes, comments,
                                                                   n=3).collect()]
    assert got == [(10, 3.0, 1), (20, 3.0, 1), (30, 1.0, 3)]


def test_inactive_users_counts_activity_at_the_cutoff_as_active(spark):
    users = spark.createDataFrame(
        [(1, "a", T(2021, 1, 1)), (2, "b", T(2021, 1, 1)), (3, "c", T(2024, 6, 1)),
         (4, "d", T(2021, 1, 1))],
        "id long, username string, created_at timestamp_ntz",
    )
    photos = spark.createDataFrame([(1, 1, T(2024, 5, 2))],
                                   "id long, user_id long, created_dat timestamp_ntz")
    likes = spark.createDataFrame([(2, 1, T(2024, 5, 1, 23, 59, 59)), (4, 1, T(2024, 7, 1))],
                                  "user_id long, photo_id long, created_at timestamp_ntz")
    comments = spark.createDataFrame([(1, 3, 1, None)], "id long, user_id long, photo_id long, "
                                                       "created_at timestamp_ntz")
    got = social.inactive_users(users, photos, likes, comments, days=30,
                                as_of=T(2024, 6, 1))
    # Cutoff is 2024-05-02 00:00: user 1 posted exactly then; user 4 liked after as_of.
    assert sorted(r.id for r in got.collect()) == [2, 3]


def test_user_segments_threshold_equality(spark):
    users = spark.createDataFrame([(u, f"u{u}", T(2021, 1, 1)) for u in (1, 2, 3)],
                                  "id long, username string, created_at timestamp_ntz")
    # User 1 has 5 photos and 51 likes on them: posts = 5 is neither > 5 nor < 5.
    photos = spark.createDataFrame([(i, 1, T(2023, 1, 1)) for i in range(1, 6)]
                                   + [(6, 2, T(2023, 1, 1))],
                                   "id long, user_id long, created_dat timestamp_ntz")
    likes = spark.createDataFrame([(3, 1 + i % 5, None) for i in range(51)] + [(3, 6, None)] * 51,
                                  "user_id long, photo_id long, created_at timestamp_ntz")
    comments = spark.createDataFrame([], "id long, user_id long, photo_id long, "
                                         "created_at timestamp_ntz")
    follows = _follows(spark, [])
    seg = {r.user_id: r.user_segment
           for r in social.user_segments_exact(users, photos, likes, comments,
                                               follows).collect()}
    assert seg == {1: "Topic-Specific Enthusiast", 2: "Content Consumer", 3: "Inactive User"}
    # Two follower rows double user 1's received counts and posts: 10 posts, 102 likes, 0
    # comments: still not engaged; distinct followers 1 is not an influencer.
    inflated = social.user_segments(users, photos, likes, comments,
                                    _follows(spark, [(3, 1), (3, 1)])).collect()
    assert {r.user_id: r.user_segment for r in inflated}[1] == "Topic-Specific Enthusiast"


def test_campaign_kpis_null_and_zero_divisors(spark):
    ads = spark.createDataFrame(
        [(1, "a", 0, 5, 1, Decimal("10.00"), Decimal("-5.00")),
         (2, "b", None, 0, 0, None, Decimal("1.00")),
         (3, "c", 200, 201, 3, Decimal("0.00"), None)],
        "id long, campaign_name string, impressions long, clicks long, conversions long, "
        "cost decimal(18,2), revenue decimal(18,2)",
    )
    got = {r.id: r for r in campaigns.campaign_kpis(ads).collect()}
    assert (got[1].ctr, got[1].conversion_rate, got[1].cpc, got[1].cpa, got[1].roas) == (
        None, 0.2, 2.0, 10.0, -0.5)
    assert (got[2].ctr, got[2].conversion_rate, got[2].cpc, got[2].roas) == (
        None, None, None, None)
    assert (got[3].ctr, got[3].cpc, got[3].roas) == (1.005, 0.0, None)


def test_rename_engagement_type_exact_and_idempotent(spark):
    df = spark.createDataFrame(
        [(1, 1, "Like", T(2023, 1, 1), "x"), (2, 1, "like", T(2023, 1, 1), "y"),
         (3, 1, " Like", T(2023, 1, 1), "z"), (4, 1, "Ｌｉｋｅ", T(2023, 1, 1),
                                                "w"),
         (5, 1, None, T(2023, 1, 1), "v"), (6, 1, "Heart", T(2023, 1, 1), "u")],
        "id long, user_id long, engagement_type string, created_at timestamp_ntz, extra string",
    )
    once = social.rename_engagement_type(df)
    assert once.columns == df.columns
    assert [r.engagement_type for r in once.orderBy("id").collect()] == [
        "Heart", "like", " Like", "Ｌｉｋｅ", None, "Heart"]
    assert sorted(social.rename_engagement_type(once).collect()) == sorted(once.collect())


def test_user_like_hour_product_counts(spark):
    users = spark.createDataFrame([(1, "a", T(2021, 1, 1)), (2, "b", T(2021, 1, 1)),
                                   (3, "c", T(2021, 1, 1))],
                                  "id long, username string, created_at timestamp_ntz")
    likes = spark.createDataFrame(
        [(1, 9, T(2023, 1, 1, 5)), (1, 9, T(2023, 1, 2, 5)), (1, 8, T(2023, 1, 1, 7)),
         (3, 9, T(2023, 1, 1, 5))],
        "user_id long, photo_id long, created_at timestamp_ntz")
    comments = spark.createDataFrame(
        [(1, 1, 9, T(2023, 1, 1)), (2, 1, 9, T(2023, 1, 1)), (3, 1, 9, T(2023, 1, 1)),
         (4, 2, 9, T(2023, 1, 1))],
        "id long, user_id long, photo_id long, created_at timestamp_ntz")
    got = sorted(tuple(r) for r in social.user_like_hour_engagement(users, likes,
                                                                     comments).collect())
    assert got == [(1, "a", 5, 6, 6), (1, "a", 7, 3, 3), (2, "b", None, 0, 1),
                   (3, "c", 5, 1, 0)]


def test_rank_top_keeps_tie_break_order_on_many_ties(spark):
    # 40 rows in 4 score groups, shuffled: ranks are shared, output follows id within ties.
    rows = [(i, float(i % 4)) for i in (37, 3, 22, 8, 15, 30, 1, 26, 11, 19, 5, 33, 12, 28, 0,
                                         39, 7, 24, 16, 2, 35, 9, 20, 13, 31, 6, 27, 18, 4, 36,
                                         10, 23, 14, 38, 25, 17, 29, 21, 34, 32)]
    df = spark.createDataFrame(rows, "id long, score double").repartition(7)
    got = [tuple(r) for r in rank_top(df, 25, "score", [F.col("id").asc()]).collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))[:25]
    ranks = {3.0: 1, 2.0: 11, 1.0: 21}
    assert got == [(i, s, ranks[s]) for i, s in expected]


def test_signup_cohort_retention_counts_each_user_once_per_month(spark):
    users = spark.createDataFrame(
        [(1, "a", T(2023, 1, 20)), (2, "b", T(2023, 1, 2)), (3, "c", T(2023, 2, 5))],
        "id long, username string, created_at timestamp_ntz",
    )
    photos = spark.createDataFrame(
        [
            (10, 1, T(2023, 1, 25)),
            (11, 1, T(2023, 3, 1)),
            # Posted by an account absent from users: not in any cohort.
            (12, 9, T(2023, 3, 1)),
            # Posted before the owner's signup: a negative offset.
            (13, 3, T(2023, 1, 31)),
        ],
        "id long, user_id long, created_dat timestamp_ntz",
    )
    likes = spark.createDataFrame(
        [
            # The same user liking twice in one month counts once, as does a post that month.
            (1, 10, T(2023, 3, 2)),
            (1, 10, T(2023, 3, 2)),
            (2, 10, T(2023, 3, 9)),
            (None, 10, T(2023, 3, 9)),
            (3, 10, None),
        ],
        "user_id long, photo_id long, created_at timestamp_ntz",
    )
    comments = spark.createDataFrame(
        [(100, 2, 10, T(2024, 1, 1))],
        "id long, user_id long, photo_id long, created_at timestamp_ntz",
    )
    got = {
        (str(r.cohort_month), r.months_since_signup, r.cohort_users, r.active_users, r.retention)
        for r in social.signup_cohort_retention(users, photos, likes, comments).collect()
    }
    assert got == {
        ("2023-01-01", 0, 2, 1, 0.5),
        ("2023-01-01", 2, 2, 2, 1.0),
        ("2023-01-01", 12, 2, 1, 0.5),
        ("2023-02-01", -1, 1, 1, 1.0),
    }


def test_department_revisit_rate_needs_a_second_day(spark):
    d = dt.date
    visits = _visits(spark, [
        # Patient 1: two rows on one day (a repeated record) is not a return.
        (1, d(2023, 1, 1), "A", "Male", "x", 10, None),
        (1, d(2023, 1, 1), "A", "Male", "x", 10, None),
        # Patient 2: two days in 'A' returns; the visit to 'B' is a first visit there.
        (2, d(2023, 1, 1), "A", "Female", "x", 10, None),
        (2, d(2023, 2, 1), "A", "Female", "x", 10, None),
        (2, d(2023, 3, 1), "B", "Female", "x", 10, None),
        # NULL department is a department of its own.
        (3, d(2023, 1, 1), None, "Female", "x", 10, None),
        (3, d(2023, 1, 2), None, "Female", "x", 10, None),
    ])
    got = {tuple(r) for r in hospital.department_revisit_rate(visits).collect()}
    assert got == {("A", 2, 4, 1, 0.5), ("B", 1, 1, 0, 0.0), (None, 1, 2, 1, 1.0)}


def test_follow_back_rates_count_distinct_accounts_and_skip_self_follows(spark):
    follows = spark.createDataFrame(
        [(1, 2), (1, 2), (2, 1), (1, 3), (1, 1), (3, 3), (4, 9)],
        "follower_id long, followee_id long",
    )
    got = {tuple(r) for r in social.follow_back_rates(follows).collect()}
    # Account 3 follows only itself, so it does not appear.
    assert got == {(1, 2, 1, 0.5), (2, 1, 1, 1.0), (4, 1, 0, 0.0)}


def test_post_hour_engagement_counts_quiet_photos_and_ignores_unknown_ones(spark):
    photos = spark.createDataFrame(
        [(1, 7, T(2023, 1, 1, 9, 5)), (2, 8, T(2023, 1, 2, 9, 59)), (3, 7, T(2023, 1, 1, 21))],
        "id long, user_id long, created_dat timestamp_ntz",
    )
    likes = spark.createDataFrame(
        # Two likes of photo 1, one with no liker, and a like of photo 99, which does not exist.
        [(5, 1, T(2023, 1, 3)), (None, 1, None), (5, 99, T(2023, 1, 3))],
        "user_id long, photo_id long, created_at timestamp_ntz",
    )
    comments = spark.createDataFrame(
        [(1, 6, 2, T(2023, 1, 3))],
        "id long, user_id long, photo_id long, created_at timestamp_ntz",
    )
    got = {tuple(r) for r in social.post_hour_engagement(photos, likes, comments).collect()}
    # Hour 9 holds photos 1 and 2; photo 3 at 21h has no likes or comments and still counts.
    assert got == {(9, 2, 2, 1, 1.0, 0.5), (21, 1, 0, 0, 0.0, 0.0)}


def test_engagement_type_mix_keeps_spellings_and_null_apart(spark):
    log = spark.createDataFrame(
        [(1, 1, "Like"), (2, 1, "Like"), (3, 2, "like"), (4, 2, None), (5, 3, "Like")],
        "id long, user_id long, engagement_type string",
    )
    got = {tuple(r) for r in social.engagement_type_mix(log).collect()}
    assert got == {("Like", 3, 2, 0.6), ("like", 1, 1, 0.2), (None, 1, 1, 0.2)}


def test_tag_monthly_usage_keeps_unknown_tags_and_drops_unknown_photos(spark):
    tags = spark.createDataFrame([(1, "sun", T(2023, 1, 1))],
                                 "id long, tag_name string, created_at timestamp_ntz")
    photos = spark.createDataFrame(
        [(10, 7, T(2023, 1, 5)), (11, 7, T(2023, 1, 20)), (12, 8, T(2023, 2, 1))],
        "id long, user_id long, created_dat timestamp_ntz",
    )
    photo_tags = spark.createDataFrame(
        # Photo 10 carries tag 1 twice; tag 2 is not in tags; photo 99 does not exist.
        [(10, 1), (10, 1), (11, 1), (12, 2), (99, 1)],
        "photo_id long, tag_id long",
    )
    got = {tuple(r) for r in social.tag_monthly_usage(tags, photo_tags, photos).collect()}
    assert got == {(1, "sun", 2023, 1, 2, 3), (2, None, 2023, 2, 1, 1)}


def test_wait_bands_and_percentiles_at_their_edges(spark):
    d = dt.date(2023, 1, 1)
    visits = _visits(spark, [
        (1, d, "A", "Male", "x", 14, 8),
        (2, d, "A", "Male", "x", 15, 6),
        (3, d, "A", "Male", "x", 15, None),
        (4, d, "A", "Male", "x", None, 9),
        # Department 'B' has no known wait at all.
        (5, d, "B", "Male", "x", None, None),
    ])
    bands = {tuple(r) for r in hospital.satisfaction_by_wait_band(visits).collect()}
    assert bands == {("A", 0, 1, 1, 8.0), ("A", 15, 2, 1, 6.0), ("A", None, 1, 1, 9.0),
                     ("B", None, 1, 0, None)}
    pct = {tuple(r) for r in hospital.department_wait_percentiles(visits).collect()}
    assert pct == {("A", 3, 15, 15), ("B", 0, None, None)}
