-- Emergency-room visits at all 16 levels of month, department, gender and race.
WITH v AS (SELECT *, CAST(date_trunc('month', visit_date) AS DATE) AS visit_month FROM er_patients)
SELECT visit_month, department_referral, patient_gender, patient_race,
       GROUPING(visit_month) = 1 AS all_months, GROUPING(department_referral) = 1 AS all_departments,
       GROUPING(patient_gender) = 1 AS all_genders, GROUPING(patient_race) = 1 AS all_races,
       COUNT(*) AS visits, COUNT(DISTINCT patient_id) AS patients,
       CAST((SUM(patient_waittime) * 20000 + COUNT(patient_waittime)) // NULLIF(2 * COUNT(patient_waittime), 0) AS DOUBLE) / 10000 AS avg_wait_time,
       CAST((SUM(patient_sat_score) * 200 + COUNT(patient_sat_score)) // NULLIF(2 * COUNT(patient_sat_score), 0) AS DOUBLE) / 100 AS avg_satisfaction
FROM v GROUP BY CUBE (visit_month, department_referral, patient_gender, patient_race)
