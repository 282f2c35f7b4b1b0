-- Per tag: bridge rows, distinct photos, and likes and comments on its photos.
WITH photo_lc AS (
    SELECT ids.photo_id,
           (SELECT COUNT(*) FROM likes l WHERE l.photo_id = ids.photo_id) AS l,
           (SELECT COUNT(*) FROM comments c WHERE c.photo_id = ids.photo_id) AS c
    FROM (SELECT DISTINCT photo_id FROM photo_tags) ids
)
SELECT t.id AS tag_id, t.tag_name,
       CAST(COUNT(pt.photo_id) AS BIGINT) AS usage_count,
       CAST(COUNT(DISTINCT pt.photo_id) AS BIGINT) AS photo_count,
       CAST(COALESCE(SUM(pl.l), 0) AS BIGINT) AS likes_photo,
       CAST(COALESCE(SUM(pl.c), 0) AS BIGINT) AS comments_photo
FROM tags t
LEFT JOIN photo_tags pt ON pt.tag_id = t.id
LEFT JOIN photo_lc pl ON pl.photo_id = pt.photo_id
GROUP BY t.id, t.tag_name
