-- Views per item for every 1 h window sliding by 300 s.
SELECT (epoch_s // 300 + i) * 300 AS window_end, item_id, count(*) AS views
FROM user_behavior, range(1, 13) r(i)
WHERE behavior = 'pv'
GROUP BY ALL
