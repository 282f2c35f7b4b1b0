-- Once all input has streamed through: like and comment rows per photo id seen in either table.
SELECT photo_id,
       CAST(COUNT(l) AS BIGINT) AS like_count,
       CAST(COUNT(c) AS BIGINT) AS comment_count
FROM (
    SELECT photo_id, 1 AS l, NULL AS c FROM likes
    UNION ALL
    SELECT photo_id, NULL, 1 FROM comments
)
GROUP BY photo_id
