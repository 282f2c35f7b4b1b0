-- Visits with the capped bonus applied to long General Practice waits.
SELECT patient_id, visit_date, department_referral, patient_gender, patient_race, patient_waittime,
       CASE WHEN department_referral = 'General Practice' AND patient_waittime > 30
                 AND patient_sat_score IS NOT NULL
            THEN CAST(LEAST(patient_sat_score + 2, 10) AS INTEGER)
            ELSE patient_sat_score END AS patient_sat_score
FROM er_patients
