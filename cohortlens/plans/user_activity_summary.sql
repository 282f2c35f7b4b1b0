-- Posts, distinct photos liked and comments written per user.
SELECT u.id AS user_id, u.username,
       CAST((SELECT COUNT(*) FROM photos p WHERE p.user_id = u.id) AS BIGINT) AS post_count,
       CAST((SELECT COUNT(DISTINCT l.photo_id) FROM likes l WHERE l.user_id = u.id) AS BIGINT) AS like_count,
       CAST((SELECT COUNT(*) FROM comments c WHERE c.user_id = u.id) AS BIGINT) AS comment_count
FROM users u
