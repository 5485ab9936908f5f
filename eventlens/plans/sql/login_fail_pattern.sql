-- A failure directly followed by a failure of the same user within 3 s; matches overlap.
WITH e AS (
  SELECT *, lag(event_type) OVER w AS pt, lag(epoch_s) OVER w AS pe, lag(seq) OVER w AS ps
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
)
SELECT user_id, ps AS first_seq, pe AS first_fail_time, seq AS second_seq, epoch_s AS second_fail_time
FROM e WHERE event_type = 'fail' AND pt = 'fail' AND epoch_s - pe < 3
