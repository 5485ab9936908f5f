-- Valid web-server log lines as typed request events.
WITH p AS (SELECT line_id, string_split(line, ' ') AS f FROM access_lines),
q AS (SELECT line_id, f, CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                              THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts FROM p)
SELECT line_id, f[1] AS ip, f[2] AS user_id, ts, f[6] AS method, f[7] AS url
FROM q WHERE len(f) >= 7 AND ts IS NOT NULL
