-- Follow edge rows whose reverse edge exists; repeats multiply.
SELECT a.follower_id, a.followee_id
FROM follows a
JOIN follows b ON a.follower_id = b.followee_id AND a.followee_id = b.follower_id
