-- Mean tag rows per tagged photo.
WITH per_photo AS (SELECT photo_id, COUNT(*) AS n FROM photo_tags GROUP BY photo_id)
SELECT CAST((2 * (SUM(n)) * 10000 + (COUNT(*))) // NULLIF(2 * (COUNT(*)), 0) AS DOUBLE) / 10000 AS avg_tags_per_post FROM per_photo
