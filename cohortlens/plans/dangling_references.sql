-- Every reference between the tables, and its values that the referred table lacks.
WITH used AS (
    SELECT 'photos' AS table_name, 'user_id' AS column_name, user_id AS value, user_id IN (SELECT id FROM users) AS found FROM photos
    UNION ALL SELECT 'likes' AS table_name, 'user_id' AS column_name, user_id AS value, user_id IN (SELECT id FROM users) AS found FROM likes
    UNION ALL SELECT 'likes' AS table_name, 'photo_id' AS column_name, photo_id AS value, photo_id IN (SELECT id FROM photos) AS found FROM likes
    UNION ALL SELECT 'comments' AS table_name, 'user_id' AS column_name, user_id AS value, user_id IN (SELECT id FROM users) AS found FROM comments
    UNION ALL SELECT 'comments' AS table_name, 'photo_id' AS column_name, photo_id AS value, photo_id IN (SELECT id FROM photos) AS found FROM comments
    UNION ALL SELECT 'follows' AS table_name, 'follower_id' AS column_name, follower_id AS value, follower_id IN (SELECT id FROM users) AS found FROM follows
    UNION ALL SELECT 'follows' AS table_name, 'followee_id' AS column_name, followee_id AS value, followee_id IN (SELECT id FROM users) AS found FROM follows
    UNION ALL SELECT 'photo_tags' AS table_name, 'photo_id' AS column_name, photo_id AS value, photo_id IN (SELECT id FROM photos) AS found FROM photo_tags
    UNION ALL SELECT 'photo_tags' AS table_name, 'tag_id' AS column_name, tag_id AS value, tag_id IN (SELECT id FROM tags) AS found FROM photo_tags
    UNION ALL SELECT 'user_interactions' AS table_name, 'user_id' AS column_name, user_id AS value, user_id IN (SELECT id FROM users) AS found FROM user_interactions
    UNION ALL SELECT 'er_doctor' AS table_name, 'patient_id' AS column_name, patient_id AS value, patient_id IN (SELECT patient_id FROM er_patients) AS found FROM er_doctor
)
SELECT table_name, column_name, COUNT(*) AS row_count, COUNT(*) FILTER (value IS NULL) AS null_rows,
       COUNT(*) FILTER (NOT found) AS dangling_rows, COUNT(DISTINCT value) FILTER (NOT found) AS dangling_ids
FROM used GROUP BY ALL
