-- Likes given plus comments written, per user.
SELECT u.id AS user_id, u.username,
       CAST((SELECT COUNT(*) FROM likes l WHERE l.user_id = u.id)
            + (SELECT COUNT(*) FROM comments c WHERE c.user_id = u.id) AS BIGINT) AS total_engagement
FROM users u
