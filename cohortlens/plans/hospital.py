"""Emergency-room analyses over visits (``er_patients``) and billed encounters (``er_doctor``).

Pairing an encounter with visits of the same patient multiplies rows; instead of materialising
that product, visits are first reduced to one profile row per patient (gender counts, score sums)
and encounters to one row per (doctor, patient) or (department, patient) with their row count
and bill total. The pair measures are then weighted sums over a join of two pre-aggregated sides,
which stays linear in the input even for patients with many visits and many encounters.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import __version__
from cohortlens.functions import ratio
from cohortlens.operators import capped_increment, conditional_update, falling_run
from cohortlens.operators import lagged_period_means, nearest_rank_percentiles, stack_by_key
from cohortlens.operators import top_k
from cohortlens.sources import TableSet
from cohortlens.sources.workspace import rewritten_table


def top_revenue_doctors(er_doctor: DataFrame, n: int = 5) -> DataFrame:
    """Doctors by billed revenue descending (NULL last), fewer distinct patients first on ties."""
    per_doctor = _doctor_revenue(er_doctor)
    order = [
        F.col("total_revenue").desc_nulls_last(),
        F.col("patient_count").asc(),
        F.col("doctor_name").asc_nulls_first(),
    ]
    return top_k(per_doctor, n, order)


def _doctor_revenue(er_doctor: DataFrame) -> DataFrame:
    return er_doctor.groupBy("doctor_name").agg(
        F.count_distinct("patient_id").alias("patient_count"),
        F.sum("total_bill").cast("decimal(28,2)").alias("total_revenue"),
    )


def _monthly_wait(er_patients: DataFrame) -> DataFrame:
    return er_patients.groupBy(
        "department_referral",
        F.year("visit_date").alias("year"),
        F.month("visit_date").alias("month"),
    ).agg(
        ratio(F.sum("patient_waittime"), F.count("patient_waittime"), 4).alias("avg_wait_time")
    )


def department_monthly_wait(er_patients: DataFrame) -> DataFrame:
    """Mean wait per department and observed month, with the two previous observed months."""
    return lagged_period_means(
        _monthly_wait(er_patients),
        ["department_referral"],
        ["year", "month"],
        "avg_wait_time",
        [(1, "last_month_wait"), (2, "two_months_ago_wait")],
    )


def departments_with_falling_wait(er_patients: DataFrame, periods: int = 3) -> DataFrame:
    """Departments whose mean wait strictly fell over ``periods`` successive observed months."""
    runs = falling_run(
        _monthly_wait(er_patients), ["department_referral"], ["year", "month"], "avg_wait_time",
        periods,
    )
    return runs.select("department_referral").distinct()


def departments_with_falling_wait_calendar(er_patients: DataFrame, periods: int = 3) -> DataFrame:
    """As :func:`departments_with_falling_wait`, but the months must be consecutive."""
    month_index = F.col("year") * 12 + F.col("month")
    runs = falling_run(
        _monthly_wait(er_patients), ["department_referral"], ["year", "month"], "avg_wait_time",
        periods, period_index=month_index,
    )
    return runs.select("department_referral").distinct()


def department_wait_summary(er_patients: DataFrame, long_wait_over: int = 30) -> DataFrame:
    """Per department: visits, mean wait, share of long waits and mean satisfaction.

    ``long_wait_share`` is the share of visits with a known wait above ``long_wait_over``
    minutes (4 places); means skip NULLs. One grouped aggregation with partial combining.
    """
    per_dept = er_patients.groupBy("department_referral").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("patient_waittime").alias("_wait_sum"),
        F.count("patient_waittime").alias("_wait_n"),
        F.count_if(F.col("patient_waittime") > long_wait_over).alias("_long"),
        F.sum("patient_sat_score").alias("_score_sum"),
        F.count("patient_sat_score").alias("scored_visits"),
    )
    return per_dept.select(
        "department_referral",
        "visits",
        ratio("_wait_sum", "_wait_n", 4).alias("avg_wait_time"),
        ratio("_long", "_wait_n", 4).alias("long_wait_share"),
        "scored_visits",
        ratio("_score_sum", "scored_visits", 2).alias("avg_satisfaction"),
    )


def department_wait_percentiles(
    er_patients: DataFrame, percents: tuple[int, ...] = (50, 90)
) -> DataFrame:
    """Per department: visits with a known wait and exact wait percentiles, in minutes.

    ``p<percent>_wait`` is the nearest-rank percentile: the shortest wait that at least that
    percent of the department's known waits do not exceed. A department whose waits are all
    unknown shows 0 and NULLs. Computed from a per-department histogram of waits, so a department
    with most of the visits never has its rows sorted or gathered in one task.
    """
    picked = nearest_rank_percentiles(
        er_patients, ["department_referral"], "patient_waittime", percents
    )
    return picked.select(
        "department_referral",
        F.col("known_values").alias("waited_visits"),
        *[F.col(f"p{p}_patient_waittime").alias(f"p{p}_wait") for p in percents],
    )


def satisfaction_by_wait_band(er_patients: DataFrame, band_minutes: int = 15) -> DataFrame:
    """Per department and wait band: visits, scored visits and mean satisfaction (2 places).

    ``wait_band_start`` is the wait rounded down to a multiple of ``band_minutes``; visits with
    an unknown wait form a NULL band. Shows how satisfaction falls with waiting, the pattern the
    satisfaction adjustment targets. One grouped aggregation with partial combining.
    """
    band = (F.floor(F.col("patient_waittime") / band_minutes) * band_minutes).cast("int")
    banded = er_patients.groupBy("department_referral", band.alias("wait_band_start")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("patient_sat_score").alias("scored_visits"),
        F.sum("patient_sat_score").alias("_score_sum"),
    )
    return banded.select(
        "department_referral", "wait_band_start", "visits", "scored_visits",
        ratio("_score_sum", "scored_visits", 2).alias("avg_satisfaction"),
    )


def department_revisit_rate(er_patients: DataFrame) -> DataFrame:
    """Per department: patients, visits, patients who returned on another day, and their share.

    A patient returned to a department if they have visits to it on at least two different
    dates, so a visit recorded twice does not count as a return. ``return_share`` is returning
    patients over patients, to 4 places. Each shuffle (by department, patient and date for the
    distinct dates, then by department and patient, then by department) moves rows already
    combined on the map side, so neither a frequent patient nor a busy department lands whole
    on one task.
    """
    per_patient = er_patients.groupBy("department_referral", "patient_id").agg(
        F.count(F.lit(1)).alias("_visits"), F.count_distinct("visit_date").alias("_days")
    )
    per_dept = per_patient.groupBy("department_referral").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("_visits").cast("bigint").alias("visits"),
        F.count_if(F.col("_days") >= 2).alias("returning_patients"),
    )
    return per_dept.select(
        "department_referral", "patients", "visits", "returning_patients",
        ratio("returning_patients", "patients", 4).alias("return_share"),
    )


def _patient_profile(er_patients: DataFrame) -> DataFrame:
    """One row per patient: visit counts by gender and the score total and count."""
    return er_patients.groupBy("patient_id").agg(
        F.count_if(F.col("patient_gender") == "Male").alias("male_visits"),
        F.count_if(F.col("patient_gender") == "Female").alias("female_visits"),
        F.sum("patient_sat_score").alias("score_sum"),
        F.count("patient_sat_score").alias("score_n"),
    )


def _doctor_pairs(er_doctor: DataFrame, er_patients: DataFrame) -> DataFrame:
    """Per doctor, measures over all (encounter, visit) pairs of the same patient."""
    encounters = er_doctor.groupBy("doctor_name", "patient_id").agg(
        F.count(F.lit(1)).alias("encounters")
    )
    joined = encounters.join(_patient_profile(er_patients), "patient_id")
    w = F.col("encounters")
    return joined.groupBy("doctor_name").agg(
        F.sum(w * F.col("male_visits")).cast("bigint").alias("male_count"),
        F.sum(w * F.col("female_visits")).cast("bigint").alias("female_count"),
        F.sum(w * F.col("score_sum")).alias("score_sum"),
        F.sum(w * F.col("score_n")).alias("score_n"),
    )


def doctor_gender_ratio(er_doctor: DataFrame, er_patients: DataFrame) -> DataFrame:
    """Male and female pair counts per doctor, and their ratio to 2 places."""
    pairs = _doctor_pairs(er_doctor, er_patients)
    return pairs.select(
        "doctor_name",
        "male_count",
        "female_count",
        ratio("male_count", "female_count", 2).alias("male_female_ratio"),
    )


def doctor_satisfaction(er_doctor: DataFrame, er_patients: DataFrame) -> DataFrame:
    """Mean non-null satisfaction score over each doctor's pairs, to 2 places."""
    pairs = _doctor_pairs(er_doctor, er_patients)
    return pairs.select(
        "doctor_name", ratio("score_sum", "score_n", 2).alias("avg_satisfaction")
    )


def doctor_race_diversity(er_doctor: DataFrame, er_patients: DataFrame) -> DataFrame:
    """Distinct non-null patient races among each doctor's pairs (0 when all are NULL)."""
    doctor_patients = er_doctor.select("doctor_name", "patient_id").distinct()
    patient_races = er_patients.select("patient_id", "patient_race").distinct()
    return (
        doctor_patients.join(patient_races, "patient_id")
        .groupBy("doctor_name")
        .agg(F.count_distinct("patient_race").alias("race_diversity"))
    )


def department_bill_gender_ratio(er_doctor: DataFrame, er_patients: DataFrame) -> DataFrame:
    """Bills of male over female pairs, to 2 places, by the encounter's department."""
    bills = er_doctor.groupBy("department_referral", "patient_id").agg(
        F.sum("total_bill").alias("bill")
    )
    joined = bills.join(_patient_profile(er_patients), "patient_id")
    per_dept = joined.groupBy("department_referral").agg(
        F.sum(F.col("bill") * F.col("male_visits")).alias("male_bills"),
        F.sum(F.col("bill") * F.col("female_visits")).alias("female_bills"),
    )
    return per_dept.select(
        "department_referral",
        ratio("male_bills", "female_bills", 2).alias("male_female_bill_ratio"),
    )


def doctor_scorecard(er_doctor: DataFrame, er_patients: DataFrame) -> DataFrame:
    """One row per doctor: revenue, patients, gender mix, satisfaction and race diversity.

    Visits are reduced to one row per (patient, race) carrying gender counts and score sums;
    encounters to one row per (doctor, patient) with their count. A single join of the two gives
    every pair measure (weighted sums over the races of a patient) and the distinct races (one
    row per (doctor, race) after a first grouping), so the product of encounters and visits is
    never built. Revenue comes from the encounters alone. The per-doctor parts are stacked and
    grouped once by doctor, so NULL names group together without null-safe joins.
    """
    revenue = _doctor_revenue(er_doctor)
    encounters = er_doctor.groupBy("doctor_name", "patient_id").agg(
        F.count(F.lit(1)).alias("encounters")
    )
    by_race = er_patients.groupBy("patient_id", "patient_race").agg(
        F.count_if(F.col("patient_gender") == "Male").alias("male_visits"),
        F.count_if(F.col("patient_gender") == "Female").alias("female_visits"),
        F.sum("patient_sat_score").alias("score_sum"),
        F.count("patient_sat_score").alias("score_n"),
    )
    w = F.col("encounters")
    per_race = encounters.join(by_race, "patient_id").groupBy("doctor_name", "patient_race").agg(
        F.sum(w * F.col("male_visits")).alias("male_count"),
        F.sum(w * F.col("female_visits")).alias("female_count"),
        F.sum(w * F.col("score_sum")).alias("score_sum"),
        F.sum(w * F.col("score_n")).alias("score_n"),
    )
    pairs = per_race.groupBy("doctor_name").agg(
        F.sum("male_count").alias("male_count"),
        F.sum("female_count").alias("female_count"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"),
        F.count("patient_race").alias("race_diversity"),
    )
    stacked = stack_by_key("doctor_name", [revenue, pairs])
    card = stacked.groupBy("doctor_name").agg(
        *[F.max(c).alias(c) for c in ("patient_count", "total_revenue", "male_count",
                                      "female_count", "score_sum", "score_n", "race_diversity")]
    )
    return card.select(
        "doctor_name",
        "patient_count",
        "total_revenue",
        F.coalesce("male_count", F.lit(0)).cast("bigint").alias("male_count"),
        F.coalesce("female_count", F.lit(0)).cast("bigint").alias("female_count"),
        ratio("male_count", "female_count", 2).alias("male_female_ratio"),
        ratio("score_sum", "score_n", 2).alias("avg_satisfaction"),
        F.coalesce("race_diversity", F.lit(0)).cast("bigint").alias("race_diversity"),
    )


def er_dashboard_totals(er_patients: DataFrame) -> DataFrame:
    """Visits, distinct patients, mean wait and mean satisfaction at every level of a dashboard's filters.

    The filters are month, department, gender and race; each may be kept or totalled over, which gives
    16 levels. A filter totalled over is NULL with its ``all_`` flag set, so a stored NULL stays a value of
    its own. Visits are first combined per patient, so repeat visits are expanded to the levels once.
    """
    filters = {"visit_month": "all_months", "department_referral": "all_departments",
               "patient_gender": "all_genders", "patient_race": "all_races"}
    sums = {"visits": F.count(F.lit(1)), "wait": F.sum("patient_waittime"), "waits": F.count("patient_waittime"),
            "score": F.sum("patient_sat_score"), "scores": F.count("patient_sat_score")}
    per_patient = (
        er_patients.withColumn("visit_month", F.trunc("visit_date", "month"))
        .groupBy(*filters, "patient_id").agg(*[c.alias(name) for name, c in sums.items()])
    )
    levels = per_patient.cube(*filters).agg(
        *[(F.grouping(name) == 1).alias(flag) for name, flag in filters.items()],
        F.count_distinct("patient_id").alias("patients"), *[F.sum(name).alias(name) for name in sums],
    )
    return levels.select(
        *filters, *filters.values(), "visits", "patients",
        ratio("wait", "waits", 4).alias("avg_wait_time"), ratio("score", "scores", 2).alias("avg_satisfaction"),
    )


def adjust_satisfaction(
    er_patients: DataFrame,
    department: str = "General Practice",
    wait_over: int = 30,
    bonus: int = 2,
    cap: int = 10,
) -> DataFrame:
    """Raise the score of long-waiting visits to one department by a capped bonus.

    Every row is kept; NULL scores and waits, waits of exactly ``wait_over`` and other
    departments keep their score. Not idempotent: each application adds the bonus again.
    """
    score = F.col("patient_sat_score")
    matches = (
        (F.col("department_referral") == F.lit(department))
        & (F.col("patient_waittime") > F.lit(wait_over))
        & score.isNotNull()
    )
    return conditional_update(er_patients, "patient_sat_score", matches,
                              capped_increment(score, bonus, cap))


# Runners: load the checked tables of one data set and run an analysis.

def top_revenue_doctors_from(spark: SparkSession, location: str) -> DataFrame:
    return top_revenue_doctors(TableSet(spark, location)["er_doctor"])


def department_monthly_wait_from(spark: SparkSession, location: str) -> DataFrame:
    return department_monthly_wait(TableSet(spark, location)["er_patients"])


def departments_with_falling_wait_from(spark: SparkSession, location: str) -> DataFrame:
    return departments_with_falling_wait(TableSet(spark, location)["er_patients"])


def departments_with_falling_wait_calendar_from(spark: SparkSession, location: str) -> DataFrame:
    return departments_with_falling_wait_calendar(TableSet(spark, location)["er_patients"])


def department_wait_summary_from(spark: SparkSession, location: str) -> DataFrame:
    return department_wait_summary(TableSet(spark, location)["er_patients"])


def department_wait_percentiles_from(spark: SparkSession, location: str) -> DataFrame:
    return department_wait_percentiles(TableSet(spark, location)["er_patients"])


def er_dashboard_totals_from(spark: SparkSession, location: str) -> DataFrame:
    return er_dashboard_totals(TableSet(spark, location)["er_patients"])


def satisfaction_by_wait_band_from(spark: SparkSession, location: str) -> DataFrame:
    return satisfaction_by_wait_band(TableSet(spark, location)["er_patients"])


def department_revisit_rate_from(spark: SparkSession, location: str) -> DataFrame:
    return department_revisit_rate(TableSet(spark, location)["er_patients"])


def doctor_gender_ratio_from(spark: SparkSession, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return doctor_gender_ratio(t["er_doctor"], t["er_patients"])


def doctor_satisfaction_from(spark: SparkSession, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return doctor_satisfaction(t["er_doctor"], t["er_patients"])


def doctor_race_diversity_from(spark: SparkSession, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return doctor_race_diversity(t["er_doctor"], t["er_patients"])


def department_bill_gender_ratio_from(spark: SparkSession, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return department_bill_gender_ratio(t["er_doctor"], t["er_patients"])


def doctor_scorecard_from(spark: SparkSession, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return doctor_scorecard(t["er_doctor"], t["er_patients"])


def write_adjusted_satisfaction(spark: SparkSession, location: str, **params: object) -> str:
    """Path of the adjusted visits, written as a new table once per state of the source files."""
    tables = TableSet(spark, location)
    return rewritten_table(
        spark, tables.path("er_patients"), "adjust_satisfaction", {**params, "library": __version__},
        lambda: adjust_satisfaction(tables["er_patients"], **params),
    )


def adjust_satisfaction_from(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(write_adjusted_satisfaction(spark, location))
