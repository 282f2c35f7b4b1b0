-- Tags by bridge rows plus likes plus comments on their photos.
WITH photo_lc AS (
    SELECT ids.photo_id,
           (SELECT COUNT(*) FROM likes l WHERE l.photo_id = ids.photo_id) AS l,
           (SELECT COUNT(*) FROM comments c WHERE c.photo_id = ids.photo_id) AS c
    FROM (SELECT DISTINCT photo_id FROM photo_tags) ids
),
per_tag AS (
    SELECT t.id AS tag_id, t.tag_name,
           COUNT(pt.photo_id) AS usage_count,
           COALESCE(SUM(pl.l), 0) AS likes_photo,
           COALESCE(SUM(pl.c), 0) AS comments_photo
    FROM tags t
    LEFT JOIN photo_tags pt ON pt.tag_id = t.id
    LEFT JOIN photo_lc pl ON pl.photo_id = pt.photo_id
    GROUP BY t.id, t.tag_name
)
SELECT tag_id, tag_name,
       CAST(usage_count AS BIGINT) AS usage_count,
       CAST(likes_photo AS BIGINT) AS likes_photo,
       CAST(comments_photo AS BIGINT) AS comments_photo
FROM per_tag
ORDER BY usage_count + likes_photo + comments_photo DESC, tag_id ASC
LIMIT 5
