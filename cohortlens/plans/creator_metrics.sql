-- For posting users: likes and comments received, and follows rows made.
WITH photo_lc AS (
    SELECT p.id, p.user_id,
           (SELECT COUNT(*) FROM likes l WHERE l.photo_id = p.id) AS l,
           (SELECT COUNT(*) FROM comments c WHERE c.photo_id = p.id) AS c
    FROM photos p
)
SELECT u.id AS user_id, u.username,
       CAST(SUM(pl.l) AS BIGINT) AS total_likes,
       CAST(SUM(pl.c) AS BIGINT) AS total_comments,
       CAST((SELECT COUNT(*) FROM follows f WHERE f.follower_id = u.id) AS BIGINT) AS followings_count
FROM users u JOIN photo_lc pl ON pl.user_id = u.id
GROUP BY u.id, u.username
