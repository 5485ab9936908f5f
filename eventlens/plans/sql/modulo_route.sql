-- Rows and distinct items per bucket of item_id mod 2.
SELECT CAST(((item_id % 2) + 2) % 2 AS INTEGER) AS bucket, count(*) AS rows, count(DISTINCT item_id) AS items
FROM user_behavior GROUP BY ALL
