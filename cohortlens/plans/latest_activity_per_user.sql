-- Latest post, like and comment time of every user, epoch when absent.
SELECT u.id AS user_id,
       COALESCE((SELECT MAX(p.created_dat) FROM photos p WHERE p.user_id = u.id), TIMESTAMP '1970-01-01') AS last_post_at,
       COALESCE((SELECT MAX(l.created_at) FROM likes l WHERE l.user_id = u.id), TIMESTAMP '1970-01-01') AS last_like_at,
       COALESCE((SELECT MAX(c.created_at) FROM comments c WHERE c.user_id = u.id), TIMESTAMP '1970-01-01') AS last_comment_at
FROM users u
