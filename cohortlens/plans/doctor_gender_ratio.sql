-- Visits of male and of female patients behind each doctor's bills, and their ratio.
WITH seen AS (
    SELECT patient_id, SUM((patient_gender = 'Male')::INT) AS men, SUM((patient_gender = 'Female')::INT) AS women
    FROM er_patients GROUP BY ALL
),
billed AS (SELECT doctor_name, patient_id, COUNT(*) AS bills FROM er_doctor GROUP BY ALL),
total AS (
    SELECT doctor_name, COALESCE(SUM(bills * men), 0)::BIGINT AS male_count, COALESCE(SUM(bills * women), 0)::BIGINT AS female_count
    FROM billed JOIN seen USING (patient_id) GROUP BY doctor_name
)
SELECT *, ((200 * male_count + female_count) // NULLIF(2 * female_count, 0))::DOUBLE / 100 AS male_female_ratio FROM total
