-- Tags whose liked photos get the most likes on average.
WITH photo_likes AS (SELECT photo_id, COUNT(*) AS l FROM likes GROUP BY photo_id),
per_tag AS (
    SELECT t.id, t.tag_name, CAST((2 * (SUM(pl.l)) * 10000 + (COUNT(*))) // NULLIF(2 * (COUNT(*)), 0) AS DOUBLE) / 10000 AS avg_likes
    FROM photo_tags pt
    JOIN tags t ON t.id = pt.tag_id
    JOIN photos p ON p.id = pt.photo_id
    JOIN photo_likes pl ON pl.photo_id = p.id
    GROUP BY t.id, t.tag_name
)
SELECT tag_name, avg_likes FROM per_tag
ORDER BY avg_likes DESC, id ASC
LIMIT 10
