-- Male over female bills per billing department, from (encounter, visit) pairs.
WITH s AS (
    SELECT d.department_referral,
           CAST(SUM(d.total_bill * CAST(p.patient_gender = 'Male' AS INTEGER)) * 100 AS HUGEINT) AS m,
           CAST(SUM(d.total_bill * CAST(p.patient_gender = 'Female' AS INTEGER)) * 100 AS HUGEINT) AS f
    FROM er_doctor d
    JOIN er_patients p ON d.patient_id = p.patient_id
    GROUP BY d.department_referral
)
SELECT department_referral,
       SIGN(m) * SIGN(f) * CAST((2 * ABS(m) * 100 + ABS(f)) // NULLIF(2 * ABS(f), 0) AS DOUBLE) / 100 AS male_female_bill_ratio
FROM s
