-- Daily login profile per user with consecutive-failure alerts dated by the later failure.
WITH e AS (
  SELECT *, lag(event_type) OVER w AS pt, lag(epoch_s) OVER w AS pe
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
),
a AS (SELECT user_id, epoch_s // 86400 AS d, count(*) AS alerts FROM e
      WHERE event_type = 'fail' AND pt = 'fail' AND epoch_s < pe + 2 GROUP BY ALL),
g AS (SELECT user_id, epoch_s // 86400 AS d, count(*) AS events,
             count(*) FILTER (WHERE event_type = 'fail') AS fails,
             count(*) FILTER (WHERE event_type = 'success') AS successes,
             count(DISTINCT ip) AS distinct_ips
      FROM login_events GROUP BY ALL)
SELECT g.user_id, CAST(make_timestamp(g.d * 86400 * 1000000) AS DATE) AS day, events, fails, successes,
       distinct_ips, coalesce(a.alerts, 0) AS alerts
FROM g LEFT JOIN a USING (user_id, d)
