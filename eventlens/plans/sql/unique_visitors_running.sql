-- For every second with a view: distinct visitors of its hour seen so far.
WITH v AS (SELECT epoch_s // 3600 * 3600 AS window_start, epoch_s, user_id FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT window_start, user_id, min(epoch_s) AS first_s FROM v WHERE user_id IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT window_start, epoch_s FROM v)
SELECT s.window_start, s.epoch_s, count(f.user_id) AS visitors
FROM s LEFT JOIN f ON f.window_start = s.window_start AND f.first_s <= s.epoch_s
GROUP BY ALL
