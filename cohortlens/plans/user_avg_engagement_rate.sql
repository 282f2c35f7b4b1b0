-- 100 x (likes + comments received) per post for posting users.
WITH photo_lc AS (
    SELECT p.id, p.user_id,
           (SELECT COUNT(*) FROM likes l WHERE l.photo_id = p.id) AS l,
           (SELECT COUNT(*) FROM comments c WHERE c.photo_id = p.id) AS c
    FROM photos p
)
SELECT u.id AS user_id, u.username,
       CAST((2 * (100 * (SUM(pl.l) + SUM(pl.c))) * 100 + (COUNT(*))) // NULLIF(2 * (COUNT(*)), 0) AS DOUBLE) / 100 AS avg_engagement_rate
FROM users u JOIN photo_lc pl ON pl.user_id = u.id
GROUP BY u.id, u.username
