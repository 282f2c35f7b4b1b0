-- Likes, named likers, comments and tag rows for every photo.
SELECT p.id AS photo_id, p.user_id,
       CAST((SELECT COUNT(*) FROM likes l WHERE l.photo_id = p.id) AS BIGINT) AS like_count,
       CAST((SELECT COUNT(l.user_id) FROM likes l WHERE l.photo_id = p.id) AS BIGINT) AS liker_rows,
       CAST((SELECT COUNT(*) FROM comments c WHERE c.photo_id = p.id) AS BIGINT) AS comment_count,
       CAST((SELECT COUNT(*) FROM photo_tags t WHERE t.photo_id = p.id) AS BIGINT) AS tag_count
FROM photos p
