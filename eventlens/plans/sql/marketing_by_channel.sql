-- Marketing events per channel and behavior, 1 h windows sliding by 10 s, without uninstalls.
SELECT (epoch_ms // 10000 + i) * 10000 - 3600000 AS window_start, (epoch_ms // 10000 + i) * 10000 AS window_end,
       channel, behavior, count(*) AS events
FROM app_marketing, range(1, 361) r(i)
WHERE behavior <> 'UNINSTALL' AND channel IS NOT NULL
GROUP BY ALL
