-- Likes received (an unliked photo counts 1), comments written, tag rows on own photos.
WITH per_photo AS (
    SELECT p.id, p.user_id,
           (SELECT COUNT(*) FROM photo_tags t WHERE t.photo_id = p.id) AS t
    FROM photos p
),
received AS (
    SELECT p.user_id, COUNT(*) AS likes
    FROM photos p LEFT JOIN likes l ON l.photo_id = p.id
    GROUP BY p.user_id
)
SELECT u.id AS user_id, u.username,
       CAST(COALESCE((SELECT r.likes FROM received r WHERE r.user_id = u.id), 0) AS BIGINT) AS total_likes,
       CAST((SELECT COUNT(*) FROM comments c WHERE c.user_id = u.id) AS BIGINT) AS total_comments,
       CAST(COALESCE((SELECT SUM(pp.t) FROM per_photo pp WHERE pp.user_id = u.id), 0) AS BIGINT) AS total_tags
FROM users u
