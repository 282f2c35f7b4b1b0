-- Per department: patients, visits, patients with visits on two or more dates, and their share.
WITH per_patient AS (
    SELECT department_referral, patient_id, COUNT(*) AS visits,
           COUNT(DISTINCT visit_date) AS days
    FROM er_patients
    GROUP BY department_referral, patient_id
)
SELECT department_referral,
       CAST(COUNT(*) AS BIGINT) AS patients,
       CAST(SUM(visits) AS BIGINT) AS visits,
       CAST(COUNT(*) FILTER (WHERE days >= 2) AS BIGINT) AS returning_patients,
       CAST((2 * COUNT(*) FILTER (WHERE days >= 2) * 10000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10000 AS return_share
FROM per_patient
GROUP BY department_referral
