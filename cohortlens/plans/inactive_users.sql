-- Accounts without any event in the last 30 days.
WITH event AS (
    SELECT user_id, created_dat AS moment FROM photos
    UNION ALL SELECT user_id, created_at FROM likes
    UNION ALL SELECT user_id, created_at FROM comments
),
active AS (SELECT DISTINCT user_id FROM event WHERE moment >= current_localtimestamp()::TIMESTAMP - INTERVAL 30 DAY)
SELECT id, username FROM users ANTI JOIN active ON users.id = active.user_id
