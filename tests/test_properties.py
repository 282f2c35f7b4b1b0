"""Randomised tables with NULLs, repeats, dangling ids and self-follows: Spark equals the SQL.

The generated rows are made up for the test. Each example is written to Parquet with the
declared types, and the analyses most exposed to join fan-out are compared with their reference
SQL on DuckDB.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortlens.plans import hospital, reference_sql, social
from helpers import assert_same, duck

BASE = dt.datetime(2023, 1, 1)
ids = st.integers(min_value=1, max_value=6)
maybe_ids = st.one_of(st.none(), ids)
known_times = st.integers(min_value=0, max_value=72).map(lambda h: BASE + dt.timedelta(hours=h))
times = st.one_of(st.none(), known_times)

TS = pa.timestamp("us")
SCHEMAS = {
    "users": pa.schema([("id", pa.int64()), ("username", pa.string()), ("created_at", TS)]),
    "photos": pa.schema([("id", pa.int64()), ("user_id", pa.int64()), ("created_dat", TS),
                         ("image_url", pa.string())]),
    "likes": pa.schema([("user_id", pa.int64()), ("photo_id", pa.int64()), ("created_at", TS)]),
    "comments": pa.schema([("id", pa.int64()), ("comment_text", pa.string()),
                           ("user_id", pa.int64()), ("photo_id", pa.int64()),
                           ("created_at", TS)]),
    "follows": pa.schema([("follower_id", pa.int64()), ("followee_id", pa.int64()),
                          ("created_at", TS)]),
    "tags": pa.schema([("id", pa.int64()), ("tag_name", pa.string()), ("created_at", TS)]),
    "photo_tags": pa.schema([("photo_id", pa.int64()), ("tag_id", pa.int64())]),
    "er_patients": pa.schema([("patient_id", pa.int64()), ("visit_date", pa.date32()),
                              ("department_referral", pa.string()),
                              ("patient_gender", pa.string()), ("patient_race", pa.string()),
                              ("patient_waittime", pa.int32()),
                              ("patient_sat_score", pa.int32())]),
    "er_doctor": pa.schema([("patient_id", pa.int64()), ("doctor_name", pa.string()),
                            ("department_referral", pa.string()),
                            ("total_bill", pa.decimal128(18, 2))]),
}

social_tables = st.fixed_dictionaries({
    "n_users": st.integers(min_value=0, max_value=5),
    "photos": st.lists(st.tuples(ids, known_times), max_size=6),
    "likes": st.lists(st.tuples(maybe_ids, ids, times), max_size=25),
    "comments": st.lists(st.tuples(ids, ids, known_times),
                         max_size=15),
    "follows": st.lists(st.tuples(ids, ids), max_size=12),
    "photo_tags": st.lists(st.tuples(ids, st.integers(min_value=1, max_value=4)), max_size=10),
})

hospital_tables = st.fixed_dictionaries({
    "visits": st.lists(st.tuples(
        ids, st.integers(min_value=0, max_value=500),
        st.sampled_from(["GP", "Ortho", None, "GP "]),
        st.sampled_from(["Male", "Female", "NC", "male", None]),
        st.sampled_from(["a", "A", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=60)),
        st.one_of(st.none(), st.integers(min_value=0, max_value=10))), max_size=15),
    "encounters": st.lists(st.tuples(
        ids, st.sampled_from(["Dr. A", "Dr. B", "dr. a"]),
        st.sampled_from(["GP", "Ortho", None]),
        st.one_of(st.none(), st.integers(min_value=-500, max_value=5000))), max_size=12),
})


def _write(folder: Path, name: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMAS[name]), folder / f"{name}.parquet")


def _social_folder(data) -> str:
    folder = Path(tempfile.mkdtemp(prefix="prop-social-"))
    _write(folder, "users", [{"id": i, "username": f"user{i}", "created_at": BASE}
                             for i in range(1, data["n_users"] + 1)])
    _write(folder, "photos", [{"id": i + 1, "user_id": u, "created_dat": t, "image_url": "x"}
                              for i, (u, t) in enumerate(data["photos"])])
    _write(folder, "likes", [{"user_id": u, "photo_id": p, "created_at": t}
                             for u, p, t in data["likes"]])
    _write(folder, "comments", [{"id": i + 1, "comment_text": "hi", "user_id": u,
                                 "photo_id": p, "created_at": t}
                                for i, (u, p, t) in enumerate(data["comments"])])
    _write(folder, "follows", [{"follower_id": a, "followee_id": b, "created_at": None}
                               for a, b in data["follows"]])
    _write(folder, "tags", [{"id": i, "tag_name": f"t{i % 2}", "created_at": BASE}
                            for i in (1, 2, 3)])
    _write(folder, "photo_tags", [{"photo_id": p, "tag_id": t} for p, t in data["photo_tags"]])
    return str(folder)


SOCIAL = {
    "user_totals": social.user_totals_from,
    "tag_scorecard": social.tag_scorecard_from,
    "user_segments": social.user_segments_from,
    "mutual_follows": social.mutual_follows_from,
    "top_users_by_engagement_rate": social.top_users_by_engagement_rate_from,
}

PROPS = settings(max_examples=6, deadline=None,
                 suppress_health_check=[HealthCheck.function_scoped_fixture,
                                        HealthCheck.too_slow])


HOSPITAL = {
    "doctor_scorecard": hospital.doctor_scorecard_from,
    "department_bill_gender_ratio": hospital.department_bill_gender_ratio_from,
    "departments_with_falling_wait": hospital.departments_with_falling_wait_from,
    "departments_with_falling_wait_calendar": hospital.departments_with_falling_wait_calendar_from,
    "top_revenue_doctors": hospital.top_revenue_doctors_from,
}


@PROPS
@given(data=hospital_tables)
def test_hospital_analyses_match_sql(spark, data):
    folder = Path(tempfile.mkdtemp(prefix="prop-hospital-"))
    start = dt.date(2023, 1, 1)
    _write(folder, "er_patients", [
        {"patient_id": p, "visit_date": start + dt.timedelta(days=d), "department_referral": dep,
         "patient_gender": g, "patient_race": r, "patient_waittime": w, "patient_sat_score": s}
        for p, d, dep, g, r, w, s in data["visits"]])
    _write(folder, "er_doctor", [
        {"patient_id": p, "doctor_name": n, "department_referral": dep,
         "total_bill": None if b is None else Decimal(b) / 100}
        for p, n, dep, b in data["encounters"]])
    con = duck(str(folder))
    for name, run in HOSPITAL.items():
        assert_same(run(spark, str(folder)), con, reference_sql(name),
                    ordered=name == "top_revenue_doctors")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.integers(min_value=0, max_value=60))),
                max_size=40))
def test_nearest_rank_percentiles_equal_a_sorted_pick(spark, rows):
    # Made-up (group, value) rows; each group's percentile is picked from its sorted values.
    from cohortlens.operators import nearest_rank_percentiles

    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: tuple(r)[1:] for r in nearest_rank_percentiles(df, ["g"], "v", [1, 50, 90, 100])
           .collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        known = sorted(v for k, v in rows if k == g and v is not None)
        picks = [known[max(-(-p * len(known) // 100), 1) - 1] if known else None
                 for p in (1, 50, 90, 100)]
        expected[g] = (len(known), *picks)
    assert got == expected


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(ids, ids), max_size=30))
def test_follow_back_rates_equal_a_direct_count(spark, edges):
    # Made-up follow edges with repeats and self-follows; counted directly in Python.
    follows = spark.createDataFrame(edges, "follower_id long, followee_id long")
    got = {r.user_id: (r.followings, r.followed_back)
           for r in social.follow_back_rates(follows).collect()}
    distinct = {(a, b) for a, b in edges if a != b}
    expected = {}
    for a, b in distinct:
        n, back = expected.get(a, (0, 0))
        expected[a] = (n + 1, back + ((b, a) in distinct))
    assert got == expected
