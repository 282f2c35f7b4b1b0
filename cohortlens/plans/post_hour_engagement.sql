-- Per hour of day of posting: photos posted, likes and comments they drew, and the means per photo.
WITH per_photo AS (
    SELECT p.id, hour(p.created_dat) AS h,
           (SELECT COUNT(*) FROM likes l WHERE l.photo_id = p.id) AS like_count,
           (SELECT COUNT(*) FROM comments c WHERE c.photo_id = p.id) AS comment_count
    FROM photos p
)
SELECT CAST(h AS BIGINT) AS post_hour,
       CAST(COUNT(*) AS BIGINT) AS photos,
       CAST(SUM(like_count) AS BIGINT) AS total_likes,
       CAST(SUM(comment_count) AS BIGINT) AS total_comments,
       CAST((2 * SUM(like_count) * 100 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS avg_likes_per_photo,
       CAST((2 * SUM(comment_count) * 100 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS avg_comments_per_photo
FROM per_photo
GROUP BY h
