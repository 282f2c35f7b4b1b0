-- Per department: visits, mean wait, share of waits above 30 minutes and mean satisfaction.
SELECT department_referral,
       CAST(COUNT(*) AS BIGINT) AS visits,
       CAST((2 * SUM(patient_waittime) * 10000 + COUNT(patient_waittime)) // NULLIF(2 * COUNT(patient_waittime), 0) AS DOUBLE) / 10000 AS avg_wait_time,
       CAST((2 * COUNT(CASE WHEN patient_waittime > 30 THEN 1 END) * 10000 + COUNT(patient_waittime)) // NULLIF(2 * COUNT(patient_waittime), 0) AS DOUBLE) / 10000 AS long_wait_share,
       CAST(COUNT(patient_sat_score) AS BIGINT) AS scored_visits,
       CAST((2 * SUM(patient_sat_score) * 100 + COUNT(patient_sat_score)) // NULLIF(2 * COUNT(patient_sat_score), 0) AS DOUBLE) / 100 AS avg_satisfaction
FROM er_patients
GROUP BY department_referral
