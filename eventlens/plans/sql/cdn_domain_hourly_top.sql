-- Top three domains by error-level traffic per tumbling hour.
WITH p AS (SELECT line_id, string_split(line, chr(9)) AS f FROM cdn_lines),
q AS (SELECT line_id, f, len(f) AS n,
             CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS ts,
             CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS traffic FROM p),
e AS (SELECT line_id, CAST(epoch(ts) AS BIGINT) AS t, f[6] AS domain, traffic FROM q
      WHERE n >= 7 AND ts IS NOT NULL AND traffic IS NOT NULL AND f[3] = 'E'),
h AS (SELECT t // 3600 * 3600 AS window_start, domain, sum(traffic) AS traffic FROM e GROUP BY ALL)
SELECT window_start, domain, traffic,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY traffic DESC, domain) AS INTEGER) AS rank
FROM h QUALIFY rank <= 3
