-- Per following account: distinct other accounts followed, how many follow back, and the share.
WITH edges AS (
    SELECT DISTINCT follower_id, followee_id FROM follows WHERE follower_id <> followee_id
)
SELECT e.follower_id AS user_id,
       CAST(COUNT(*) AS BIGINT) AS followings,
       CAST(COUNT(r.follower_id) AS BIGINT) AS followed_back,
       CAST((2 * COUNT(r.follower_id) * 10000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10000 AS follow_back_share
FROM edges e
LEFT JOIN edges r ON r.follower_id = e.followee_id AND r.followee_id = e.follower_id
GROUP BY e.follower_id
