-- Mean satisfaction score over each doctor's (encounter, visit) pairs.
SELECT d.doctor_name,
       CAST((2 * (SUM(p.patient_sat_score)) * 100 + (COUNT(p.patient_sat_score))) // NULLIF(2 * (COUNT(p.patient_sat_score)), 0) AS DOUBLE) / 100 AS avg_satisfaction
FROM er_doctor d
JOIN er_patients p ON d.patient_id = p.patient_id
GROUP BY d.doctor_name
