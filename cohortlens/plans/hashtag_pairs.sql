-- Hashtags that share a photo, with their shares and lift.
WITH used AS (
    SELECT DISTINCT photo_id, tag_id FROM photo_tags WHERE tag_id IN (SELECT id FROM tags)
),
uses AS (SELECT tag_id, COUNT(*) AS n FROM used GROUP BY tag_id)
SELECT x.tag_id AS tag_a, y.tag_id AS tag_b, COUNT(*) AS photos_both,
       COUNT(*) / ANY_VALUE(a.n) AS share_of_a, COUNT(*) / ANY_VALUE(b.n) AS share_of_b,
       COUNT(*) * (SELECT COUNT(DISTINCT photo_id) FROM used) / (ANY_VALUE(a.n) * ANY_VALUE(b.n)) AS lift
FROM used x JOIN used y ON x.photo_id = y.photo_id AND x.tag_id < y.tag_id
JOIN uses a ON a.tag_id = x.tag_id JOIN uses b ON b.tag_id = y.tag_id
GROUP BY x.tag_id, y.tag_id
