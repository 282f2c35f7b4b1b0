-- In-degree of every followed account.
SELECT followee_id AS user_id, CAST(COUNT(*) AS BIGINT) AS follower_rows,
       CAST(COUNT(DISTINCT follower_id) AS BIGINT) AS distinct_followers
FROM follows GROUP BY followee_id
