-- Departments whose mean wait fell over three successive observed months.
WITH monthly AS (
    SELECT department_referral,
           CAST(year(visit_date) AS INTEGER) AS year,
           CAST(month(visit_date) AS INTEGER) AS month,
           CAST((2 * (SUM(patient_waittime)) * 10000 + (COUNT(patient_waittime))) // NULLIF(2 * (COUNT(patient_waittime)), 0) AS DOUBLE) / 10000 AS avg_wait_time
    FROM er_patients
    GROUP BY ALL
),
lagged AS (
    SELECT department_referral, avg_wait_time AS m0,
           LAG(avg_wait_time, 1) OVER w AS m1,
           LAG(avg_wait_time, 2) OVER w AS m2
    FROM monthly
    WINDOW w AS (PARTITION BY department_referral ORDER BY year, month)
)
SELECT DISTINCT department_referral
FROM lagged
WHERE m0 < m1 AND m1 < m2
