-- The account that follows the most others, counted in edges.
SELECT follower_id AS user_id, CAST(COUNT(*) AS BIGINT) AS followings_count
FROM follows GROUP BY follower_id
ORDER BY followings_count DESC, user_id ASC
LIMIT 1
