-- Likes and comments per user and hour in the 30 days up to the latest like or comment.
WITH events AS (
    SELECT user_id, hour(created_at) AS h, 1 AS is_like, 0 AS is_comment FROM likes
    WHERE created_at IS NOT NULL
      AND created_at BETWEEN (SELECT MAX(created_at) FROM (SELECT created_at FROM likes UNION ALL SELECT created_at FROM comments)) - INTERVAL 30 DAY AND (SELECT MAX(created_at) FROM (SELECT created_at FROM likes UNION ALL SELECT created_at FROM comments))
    UNION ALL
    SELECT user_id, hour(created_at) AS h, 0, 1 FROM comments
    WHERE created_at IS NOT NULL
      AND created_at BETWEEN (SELECT MAX(created_at) FROM (SELECT created_at FROM likes UNION ALL SELECT created_at FROM comments)) - INTERVAL 30 DAY AND (SELECT MAX(created_at) FROM (SELECT created_at FROM likes UNION ALL SELECT created_at FROM comments))
)
SELECT u.id AS user_id, u.username, CAST(e.h AS BIGINT) AS engagement_hour,
       CAST(SUM(e.is_like) AS BIGINT) AS total_likes,
       CAST(SUM(e.is_comment) AS BIGINT) AS total_comments
FROM users u JOIN events e ON e.user_id = u.id
GROUP BY u.id, u.username, e.h
