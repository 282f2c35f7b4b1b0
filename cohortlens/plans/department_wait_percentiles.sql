-- Per department: visits with a known wait, and the median and 90th-percentile wait (nearest rank).
SELECT department_referral,
       CAST(COUNT(patient_waittime) AS BIGINT) AS waited_visits,
       quantile_disc(patient_waittime, 0.5) AS p50_wait,
       quantile_disc(patient_waittime, 0.9) AS p90_wait
FROM er_patients
GROUP BY department_referral
