-- Interactions with the exact value 'Like' recoded to 'Heart'.
SELECT id, user_id,
       CASE WHEN engagement_type = 'Like' THEN 'Heart' ELSE engagement_type END AS engagement_type,
       created_at
FROM user_interactions
