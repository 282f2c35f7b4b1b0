-- First and last time of every user's like of a photo, and its rows.
SELECT user_id, photo_id, MIN(created_at) AS first_liked_at, MAX(created_at) AS last_liked_at, COUNT(*) AS like_rows
FROM likes GROUP BY ALL
