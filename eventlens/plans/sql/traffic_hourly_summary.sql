-- Hourly views, exact and bitmap visitors, and the most viewed item.
WITH v AS (
  SELECT epoch_s // 3600 * 3600 AS window_start, item_id, user_id,
         CASE WHEN user_id IS NOT NULL THEN
           list_reduce(list_transform(string_split(CAST(abs(user_id) AS VARCHAR), ''), lambda c: ascii(c)::BIGINT),
                       lambda h, c: (h * 61 + c) % 536870912, 0::BIGINT) END AS off
  FROM user_behavior WHERE behavior = 'pv'
),
b AS (SELECT window_start, count(*) AS views, count(DISTINCT user_id) AS visitors,
             count(DISTINCT off) AS bitmap_visitors FROM v GROUP BY ALL),
i AS (SELECT window_start, item_id, count(*) AS n FROM v GROUP BY ALL),
t AS (SELECT window_start, item_id, n FROM i
      QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY n DESC, item_id) = 1)
SELECT b.window_start, views, visitors, bitmap_visitors, t.item_id AS top_item, t.n AS top_item_views
FROM b JOIN t USING (window_start)
