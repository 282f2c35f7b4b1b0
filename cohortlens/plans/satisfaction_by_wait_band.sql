-- Per department and 15-minute wait band: visits, scored visits and mean satisfaction.
SELECT department_referral,
       CAST(floor(patient_waittime / 15) * 15 AS INTEGER) AS wait_band_start,
       CAST(COUNT(*) AS BIGINT) AS visits,
       CAST(COUNT(patient_sat_score) AS BIGINT) AS scored_visits,
       CAST((2 * SUM(patient_sat_score) * 100 + COUNT(patient_sat_score)) // NULLIF(2 * COUNT(patient_sat_score), 0) AS DOUBLE) / 100 AS avg_satisfaction
FROM er_patients
GROUP BY ALL
