-- Top three known categories by views for every tumbling hour.
WITH c AS (SELECT epoch_s // 3600 * 3600 AS window_start, category_id, count(*) AS views
           FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY ALL)
SELECT window_start, category_id, views,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY views DESC, category_id) AS INTEGER) AS rank
FROM c QUALIFY rank <= 3
