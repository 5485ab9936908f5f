-- Mean view time per item by integer division, as a double.
SELECT item_id, CAST(floor(sum(CAST(epoch_s AS HUGEINT)) / count(*)) AS DOUBLE) AS mean_epoch_s
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
