-- Top five URLs of every 600 s window sliding by 5 s, after lateness.
WITH p AS (SELECT line_id, string_split(line, ' ') AS f FROM access_lines),
q AS (SELECT line_id, f[7] AS url,
             CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts, len(f) AS n FROM p),
t AS (SELECT line_id, url, CAST(epoch(ts) AS BIGINT) AS t FROM q WHERE n >= 7 AND ts IS NOT NULL),
m AS (SELECT *, max(t) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM t),
w AS (SELECT url, (t // 5 + i) * 5 AS window_end, seen FROM m, range(1, 121) r(i)),
c AS (SELECT window_end, url, count(*) AS views FROM w WHERE seen IS NULL OR window_end > seen - 61 GROUP BY ALL)
SELECT window_end, url, views,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY views DESC, url) AS INTEGER) AS rank
FROM c QUALIFY rank <= 5
