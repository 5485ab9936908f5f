-- Error-level traffic per domain per tumbling minute; rows whose window ended 4 s before the
-- largest earlier event time are late.
WITH p AS (SELECT line_id, string_split(line, chr(9)) AS f FROM cdn_lines),
q AS (SELECT line_id, f, len(f) AS n,
             CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS ts,
             CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS traffic FROM p),
e AS (SELECT line_id, CAST(epoch(ts) AS BIGINT) AS t, f[6] AS domain, traffic FROM q
      WHERE n >= 7 AND ts IS NOT NULL AND traffic IS NOT NULL AND f[3] = 'E'),
m AS (SELECT *, max(t) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM e)
SELECT domain, t // 60 * 60 AS window_start, t // 60 * 60 + 60 AS window_end, sum(traffic) AS traffic,
       max(t) AS last_event_time, count(*) AS events
FROM m WHERE seen IS NULL OR t // 60 * 60 + 60 > seen - 4 GROUP BY ALL
