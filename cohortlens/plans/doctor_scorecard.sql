-- One row per doctor: revenue, patients, gender mix, satisfaction and race diversity.
WITH rev AS (
    SELECT doctor_name, COUNT(DISTINCT patient_id) AS patient_count,
           CAST(SUM(total_bill) AS DECIMAL(28, 2)) AS total_revenue
    FROM er_doctor GROUP BY doctor_name
),
pairs AS (
    SELECT d.doctor_name,
           COUNT(*) FILTER (p.patient_gender = 'Male') AS male_count,
           COUNT(*) FILTER (p.patient_gender = 'Female') AS female_count,
           SUM(p.patient_sat_score) AS score_sum,
           COUNT(p.patient_sat_score) AS score_n,
           COUNT(DISTINCT p.patient_race) AS race_diversity
    FROM er_doctor d JOIN er_patients p ON d.patient_id = p.patient_id
    GROUP BY d.doctor_name
)
SELECT r.doctor_name,
       CAST(r.patient_count AS BIGINT) AS patient_count,
       r.total_revenue,
       CAST(COALESCE(p.male_count, 0) AS BIGINT) AS male_count,
       CAST(COALESCE(p.female_count, 0) AS BIGINT) AS female_count,
       CAST((2 * (p.male_count) * 100 + (p.female_count)) // NULLIF(2 * (p.female_count), 0) AS DOUBLE) / 100 AS male_female_ratio,
       CAST((2 * (p.score_sum) * 100 + (p.score_n)) // NULLIF(2 * (p.score_n), 0) AS DOUBLE) / 100 AS avg_satisfaction,
       CAST(COALESCE(p.race_diversity, 0) AS BIGINT) AS race_diversity
FROM rev r
LEFT JOIN pairs p ON p.doctor_name IS NOT DISTINCT FROM r.doctor_name
