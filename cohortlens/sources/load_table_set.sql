-- Row count of each of the eleven tables.
SELECT 'er_patients' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM er_patients
UNION ALL SELECT 'er_doctor', COUNT(*) FROM er_doctor
UNION ALL SELECT 'users', COUNT(*) FROM users
UNION ALL SELECT 'photos', COUNT(*) FROM photos
UNION ALL SELECT 'likes', COUNT(*) FROM likes
UNION ALL SELECT 'comments', COUNT(*) FROM comments
UNION ALL SELECT 'follows', COUNT(*) FROM follows
UNION ALL SELECT 'tags', COUNT(*) FROM tags
UNION ALL SELECT 'photo_tags', COUNT(*) FROM photo_tags
UNION ALL SELECT 'ad_campaigns', COUNT(*) FROM ad_campaigns
UNION ALL SELECT 'user_interactions', COUNT(*) FROM user_interactions
