-- Every user with the platform-wide counts of likes, comments and follows.
WITH totals AS (
    SELECT (SELECT COUNT(*) FROM likes) AS total_likes,
           (SELECT COUNT(*) FROM comments) AS total_comments,
           (SELECT COUNT(*) FROM follows) AS total_follows
)
SELECT u.id AS user_id, u.username,
       CAST(t.total_likes AS BIGINT) AS total_likes,
       CAST(t.total_comments AS BIGINT) AS total_comments,
       CAST(t.total_follows AS BIGINT) AS total_follows,
       CAST(t.total_likes + t.total_comments + t.total_follows AS BIGINT) AS total_engagement
FROM users u, totals t
