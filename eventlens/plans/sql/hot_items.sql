-- Top three items by views for every 1 h window sliding by 300 s.
WITH v AS (SELECT item_id, epoch_s FROM user_behavior WHERE behavior = 'pv'),
c AS (
  SELECT (epoch_s // 300 + i) * 300 AS window_end, item_id, count(*) AS views
  FROM v, range(1, 13) r(i) GROUP BY ALL
)
SELECT window_end, item_id, views,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id) AS INTEGER) AS rank
FROM c QUALIFY rank <= 3
