-- Mean tag rows over all photos, untagged ones counting zero.
WITH per_photo AS (
    SELECT p.id, COUNT(t.photo_id) AS n
    FROM photos p LEFT JOIN photo_tags t ON t.photo_id = p.id
    GROUP BY p.id
)
SELECT CAST((2 * (SUM(n)) * 10000 + (COUNT(*))) // NULLIF(2 * (COUNT(*)), 0) AS DOUBLE) / 10000 AS avg_tags_per_post FROM per_photo
