-- Mean wait per department and observed month with the two previous observed months.
WITH monthly AS (
    SELECT department_referral,
           CAST(year(visit_date) AS INTEGER) AS year,
           CAST(month(visit_date) AS INTEGER) AS month,
           CAST((2 * (SUM(patient_waittime)) * 10000 + (COUNT(patient_waittime))) // NULLIF(2 * (COUNT(patient_waittime)), 0) AS DOUBLE) / 10000 AS avg_wait_time
    FROM er_patients
    GROUP BY ALL
)
SELECT department_referral, year, month, avg_wait_time,
       LAG(avg_wait_time, 1) OVER w AS last_month_wait,
       LAG(avg_wait_time, 2) OVER w AS two_months_ago_wait
FROM monthly
WINDOW w AS (PARTITION BY department_referral ORDER BY year, month)
