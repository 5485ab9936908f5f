-- Failure bursts: each user's events are walked in (epoch_s, seq) order. A failure outside an
-- open burst opens one over [t, t + 2]; failures inside join it; a non-failure inside cancels
-- it; the first event after the span closes it. Closed or final bursts of 2+ failures report.
WITH RECURSIVE ev AS (
  SELECT user_id, seq, epoch_s AS t, event_type = 'fail' AS f,
         row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS rn
  FROM login_events
),
walk AS (
  SELECT user_id, rn,
         CASE WHEN f THEN t END AS s, CASE WHEN f THEN seq END AS s_seq, CASE WHEN f THEN t END AS l,
         CASE WHEN f THEN 1 ELSE 0 END AS n,
         CAST(NULL AS BIGINT) AS o_s, CAST(NULL AS BIGINT) AS o_seq, CAST(NULL AS BIGINT) AS o_l, 0 AS o_n
  FROM ev WHERE rn = 1
  UNION ALL
  SELECT e.user_id, e.rn,
         CASE WHEN w.s IS NOT NULL AND e.t <= w.s + 2 THEN (CASE WHEN e.f THEN w.s END)
              ELSE (CASE WHEN e.f THEN e.t END) END,
         CASE WHEN w.s IS NOT NULL AND e.t <= w.s + 2 THEN (CASE WHEN e.f THEN w.s_seq END)
              ELSE (CASE WHEN e.f THEN e.seq END) END,
         CASE WHEN w.s IS NOT NULL AND e.t <= w.s + 2 THEN (CASE WHEN e.f THEN e.t END)
              ELSE (CASE WHEN e.f THEN e.t END) END,
         CASE WHEN w.s IS NOT NULL AND e.t <= w.s + 2 THEN (CASE WHEN e.f THEN w.n + 1 ELSE 0 END)
              ELSE (CASE WHEN e.f THEN 1 ELSE 0 END) END,
         CASE WHEN w.s IS NOT NULL AND e.t > w.s + 2 THEN w.s END,
         CASE WHEN w.s IS NOT NULL AND e.t > w.s + 2 THEN w.s_seq END,
         CASE WHEN w.s IS NOT NULL AND e.t > w.s + 2 THEN w.l END,
         CASE WHEN w.s IS NOT NULL AND e.t > w.s + 2 THEN w.n ELSE 0 END
  FROM walk w JOIN ev e ON e.user_id = w.user_id AND e.rn = w.rn + 1
),
last_rn AS (SELECT user_id, max(rn) AS rn FROM ev GROUP BY user_id)
SELECT user_id, o_seq AS first_seq, o_s AS first_fail_time, o_l AS last_fail_time, CAST(o_n AS BIGINT) AS fails
FROM walk WHERE o_n >= 2
UNION ALL
SELECT w.user_id, w.s_seq, w.s, w.l, CAST(w.n AS BIGINT)
FROM walk w JOIN last_rn USING (user_id, rn) WHERE w.s IS NOT NULL AND w.n >= 2
