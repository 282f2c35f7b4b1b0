-- Posters with the most likes plus comments received per post, ranked with gaps.
WITH photo_lc AS (
    SELECT p.id, p.user_id,
           (SELECT COUNT(*) FROM likes l WHERE l.photo_id = p.id) AS l,
           (SELECT COUNT(*) FROM comments c WHERE c.photo_id = p.id) AS c
    FROM photos p
),
rates AS (
    SELECT user_id, CAST((2 * (SUM(l) + SUM(c)) * 10000 + (COUNT(*))) // NULLIF(2 * (COUNT(*)), 0) AS DOUBLE) / 10000 AS engagement_rate
    FROM photo_lc GROUP BY user_id
),
ranked AS (
    SELECT user_id, engagement_rate,
           CAST(RANK() OVER (ORDER BY engagement_rate DESC) AS BIGINT) AS full_rank
    FROM rates
)
SELECT user_id, engagement_rate, full_rank AS rank_pos
FROM ranked
ORDER BY engagement_rate DESC, user_id ASC
LIMIT 10
