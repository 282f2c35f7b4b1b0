-- Per calendar month: known users who posted, liked or commented, by kind and in all.
WITH activity AS (
    SELECT user_id, created_dat AS ts, 'post' AS kind FROM photos
    UNION ALL SELECT user_id, created_at, 'like' FROM likes
    UNION ALL SELECT user_id, created_at, 'comment' FROM comments
)
SELECT CAST(year(a.ts) AS INTEGER) AS year, CAST(month(a.ts) AS INTEGER) AS month,
       CAST(COUNT(DISTINCT a.user_id) AS BIGINT) AS active_users,
       CAST(COUNT(DISTINCT CASE WHEN a.kind = 'post' THEN a.user_id END) AS BIGINT) AS posters,
       CAST(COUNT(DISTINCT CASE WHEN a.kind = 'like' THEN a.user_id END) AS BIGINT) AS likers,
       CAST(COUNT(DISTINCT CASE WHEN a.kind = 'comment' THEN a.user_id END) AS BIGINT) AS commenters
FROM activity a
JOIN users u ON u.id = a.user_id
WHERE a.ts IS NOT NULL
GROUP BY ALL
