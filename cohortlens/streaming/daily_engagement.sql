-- Once all input has streamed through: likes and comments per calendar day of the event.
WITH events AS (
    SELECT CAST(created_at AS DATE) AS day, 1 AS is_like, 0 AS is_comment FROM likes
    WHERE created_at IS NOT NULL
    UNION ALL
    SELECT CAST(created_at AS DATE) AS day, 0, 1 FROM comments
    WHERE created_at IS NOT NULL
)
SELECT day, CAST(SUM(is_like) AS BIGINT) AS likes, CAST(SUM(is_comment) AS BIGINT) AS comments
FROM events
GROUP BY day
