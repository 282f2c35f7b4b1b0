-- Per engagement type as stored: interactions, distinct users, and share of all interactions.
SELECT engagement_type,
       CAST(COUNT(*) AS BIGINT) AS interactions,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users,
       CAST((2 * COUNT(*) * 10000 + (SELECT COUNT(*) FROM user_interactions))
            // (2 * (SELECT COUNT(*) FROM user_interactions)) AS DOUBLE) / 10000 AS interaction_share
FROM user_interactions
GROUP BY engagement_type
