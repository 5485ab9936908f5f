-- Distinct non-NULL visitors per tumbling hour.
SELECT epoch_s // 3600 * 3600 AS window_start, epoch_s // 3600 * 3600 + 3600 AS window_end,
       count(DISTINCT user_id) AS visitors
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
