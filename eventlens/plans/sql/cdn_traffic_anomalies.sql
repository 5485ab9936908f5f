-- Hours with more than twice a domain's median traffic at the same hour of the three days before.
WITH p AS (SELECT line_id, string_split(line, chr(9)) AS f FROM cdn_lines),
q AS (SELECT line_id, f, len(f) AS n,
             CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS ts,
             CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS traffic FROM p),
h AS (SELECT f[6] AS domain, epoch(ts)::BIGINT // 3600 * 3600 AS window_start, sum(traffic)::BIGINT AS traffic
      FROM q WHERE n >= 7 AND ts IS NOT NULL AND traffic IS NOT NULL AND f[3] = 'E' GROUP BY ALL),
u AS (SELECT h.*, list_sort([coalesce(a.traffic, 0), coalesce(b.traffic, 0), coalesce(c.traffic, 0)])[2] AS usual FROM h
      LEFT JOIN h a ON a.domain = h.domain AND a.window_start = h.window_start - 86400
      LEFT JOIN h b ON b.domain = h.domain AND b.window_start = h.window_start - 172800
      LEFT JOIN h c ON c.domain = h.domain AND c.window_start = h.window_start - 259200)
SELECT domain, window_start, traffic, usual FROM u
WHERE traffic > 0 AND traffic > 2 * usual AND window_start >= (SELECT min(window_start) FROM h) + 259200
