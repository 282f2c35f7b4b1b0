-- The account with the most follower edges.
SELECT followee_id AS user_id, CAST(COUNT(*) AS BIGINT) AS followers_count
FROM follows GROUP BY followee_id
ORDER BY followers_count DESC, user_id ASC
LIMIT 1
