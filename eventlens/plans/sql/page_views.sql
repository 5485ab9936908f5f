-- Views per tumbling hour.
SELECT epoch_s // 3600 * 3600 AS window_start, epoch_s // 3600 * 3600 + 3600 AS window_end, count(*) AS views
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
