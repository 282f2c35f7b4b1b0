-- Likes given, comments written and accounts followed per user, and their sum.
WITH g AS (
    SELECT u.id, u.username,
           (SELECT COUNT(*) FROM likes l WHERE l.user_id = u.id) AS total_likes,
           (SELECT COUNT(*) FROM comments c WHERE c.user_id = u.id) AS total_comments,
           (SELECT COUNT(*) FROM follows f WHERE f.follower_id = u.id) AS total_follows
    FROM users u
)
SELECT id AS user_id, username,
       CAST(total_likes AS BIGINT) AS total_likes,
       CAST(total_comments AS BIGINT) AS total_comments,
       CAST(total_follows AS BIGINT) AS total_follows,
       CAST(total_likes + total_comments + total_follows AS BIGINT) AS total_engagement
FROM g
