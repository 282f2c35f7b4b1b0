-- Distinct (user, hour of day) pairs with a like or a comment.
SELECT user_id, CAST(hour(created_at) AS BIGINT) AS engagement_hour
FROM likes WHERE user_id IS NOT NULL AND created_at IS NOT NULL
UNION
SELECT user_id, CAST(hour(created_at) AS BIGINT) FROM comments
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
