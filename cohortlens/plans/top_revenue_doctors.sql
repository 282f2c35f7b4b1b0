-- Top 5 doctors by billed revenue; fewer distinct patients, then name, break ties.
SELECT doctor_name,
       CAST(COUNT(DISTINCT patient_id) AS BIGINT) AS patient_count,
       CAST(SUM(total_bill) AS DECIMAL(28, 2)) AS total_revenue
FROM er_doctor
GROUP BY doctor_name
ORDER BY total_revenue DESC NULLS LAST, patient_count ASC, doctor_name ASC NULLS FIRST
LIMIT 5
