-- Distinct non-null patient races per doctor.
SELECT d.doctor_name, CAST(COUNT(DISTINCT p.patient_race) AS BIGINT) AS race_diversity
FROM er_doctor d
JOIN er_patients p ON d.patient_id = p.patient_id
GROUP BY d.doctor_name
