-- Per tag and calendar month of posting: distinct tagged photos and bridge rows.
SELECT pt.tag_id, t.tag_name,
       CAST(year(p.created_dat) AS INTEGER) AS year,
       CAST(month(p.created_dat) AS INTEGER) AS month,
       CAST(COUNT(DISTINCT pt.photo_id) AS BIGINT) AS photos,
       CAST(COUNT(*) AS BIGINT) AS tag_rows
FROM photo_tags pt
JOIN photos p ON p.id = pt.photo_id
LEFT JOIN tags t ON t.id = pt.tag_id
GROUP BY pt.tag_id, t.tag_name, year(p.created_dat), month(p.created_dat)
