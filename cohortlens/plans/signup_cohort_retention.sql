-- Per signup month and months since signup: cohort size, users who posted, liked or commented, and their share.
WITH activity AS (
    SELECT user_id, created_dat AS ts FROM photos
    UNION ALL SELECT user_id, created_at FROM likes
    UNION ALL SELECT user_id, created_at FROM comments
),
user_months AS (
    SELECT DISTINCT user_id, year(ts) * 12 + month(ts) - 1 AS month
    FROM activity
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
cohorts AS (
    SELECT id, year(created_at) * 12 + month(created_at) - 1 AS cohort FROM users
),
sizes AS (
    SELECT cohort, COUNT(*) AS cohort_users FROM cohorts GROUP BY cohort
),
active AS (
    SELECT c.cohort, m.month - c.cohort AS offset_months, COUNT(*) AS active_users
    FROM user_months m JOIN cohorts c ON c.id = m.user_id
    GROUP BY c.cohort, m.month - c.cohort
)
SELECT make_date(CAST(a.cohort // 12 AS INTEGER), CAST(a.cohort % 12 + 1 AS INTEGER), 1) AS cohort_month,
       CAST(a.offset_months AS INTEGER) AS months_since_signup,
       CAST(s.cohort_users AS BIGINT) AS cohort_users,
       CAST(a.active_users AS BIGINT) AS active_users,
       CAST((2 * a.active_users * 10000 + s.cohort_users) // (2 * s.cohort_users) AS DOUBLE) / 10000 AS retention
FROM active a
JOIN sizes s ON s.cohort = a.cohort
