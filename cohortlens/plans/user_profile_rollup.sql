-- One row per user with posts, activity given and received, follower edges and last post.
SELECT u.id AS user_id, u.username,
       CAST((SELECT COUNT(*) FROM photos p WHERE p.user_id = u.id) AS BIGINT) AS post_count,
       CAST((SELECT COUNT(*) FROM photos p JOIN likes l ON l.photo_id = p.id WHERE p.user_id = u.id) AS BIGINT) AS likes_received,
       CAST((SELECT COUNT(*) FROM photos p JOIN comments c ON c.photo_id = p.id WHERE p.user_id = u.id) AS BIGINT) AS comments_received,
       CAST((SELECT COUNT(*) FROM likes l WHERE l.user_id = u.id) AS BIGINT) AS likes_given,
       CAST((SELECT COUNT(*) FROM comments c WHERE c.user_id = u.id) AS BIGINT) AS comments_given,
       CAST((SELECT COUNT(*) FROM follows f WHERE f.followee_id = u.id) AS BIGINT) AS follower_rows,
       CAST((SELECT COUNT(*) FROM follows f WHERE f.follower_id = u.id) AS BIGINT) AS following_rows,
       (SELECT MAX(p.created_dat) FROM photos p WHERE p.user_id = u.id) AS last_post_at
FROM users u
