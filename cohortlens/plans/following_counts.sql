-- Out-degree of every following account.
SELECT follower_id AS user_id, CAST(COUNT(*) AS BIGINT) AS following_rows,
       CAST(COUNT(DISTINCT followee_id) AS BIGINT) AS distinct_followees
FROM follows GROUP BY follower_id
