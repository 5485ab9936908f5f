-- All marketing events except uninstalls, 1 h windows sliding by 10 s.
SELECT (epoch_ms // 10000 + i) * 10000 - 3600000 AS window_start, (epoch_ms // 10000 + i) * 10000 AS window_end,
       'app marketing' AS channel, 'total' AS behavior, count(*) AS events
FROM app_marketing, range(1, 361) r(i)
WHERE behavior <> 'UNINSTALL'
GROUP BY ALL
