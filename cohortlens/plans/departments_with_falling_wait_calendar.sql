-- Departments whose mean wait fell over three consecutive calendar months.
WITH monthly AS (
    SELECT department_referral,
           CAST(year(visit_date) AS INTEGER) AS year,
           CAST(month(visit_date) AS INTEGER) AS month,
           CAST((2 * (SUM(patient_waittime)) * 10000 + (COUNT(patient_waittime))) // NULLIF(2 * (COUNT(patient_waittime)), 0) AS DOUBLE) / 10000 AS avg_wait_time
    FROM er_patients
    GROUP BY ALL
),
indexed AS (SELECT *, year * 12 + month AS idx FROM monthly)
SELECT DISTINCT a.department_referral
FROM indexed a
JOIN indexed b ON b.department_referral IS NOT DISTINCT FROM a.department_referral
              AND b.idx = a.idx - 1
JOIN indexed c ON c.department_referral IS NOT DISTINCT FROM a.department_referral
              AND c.idx = a.idx - 2
WHERE a.avg_wait_time < b.avg_wait_time AND b.avg_wait_time < c.avg_wait_time
