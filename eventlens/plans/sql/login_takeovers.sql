-- Successes that directly follow a run of failures with two less than 2 s apart.
WITH e AS (SELECT *, lag(event_type) OVER w AS before, lag(epoch_s) OVER w AS before_s,
                  row_number() OVER w AS n, row_number() OVER (PARTITION BY user_id, event_type = 'fail' ORDER BY epoch_s, seq) AS k
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)),
runs AS (SELECT user_id, max(n) AS last_n, count(*) AS fails, min(epoch_s) AS first_fail_time, max(epoch_s) AS last_fail_time
         FROM e WHERE event_type = 'fail' GROUP BY user_id, n - k
         HAVING bool_or(before = 'fail' AND epoch_s - before_s < 2))
SELECT e.seq AS success_seq, user_id, e.epoch_s AS success_time, e.ip, fails, first_fail_time, last_fail_time
FROM runs JOIN e USING (user_id) WHERE e.n = last_n + 1 AND e.event_type = 'success'
