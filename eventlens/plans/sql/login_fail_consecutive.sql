-- Two directly consecutive failures of a user less than 2 s apart.
WITH e AS (
  SELECT *, lag(event_type) OVER w AS pt, lag(epoch_s) OVER w AS pe, lag(seq) OVER w AS ps
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
)
SELECT user_id, ps AS first_seq, pe AS first_fail_time, seq AS last_seq, epoch_s AS last_fail_time,
       'login fail in 2 seconds.' AS msg
FROM e WHERE event_type = 'fail' AND pt = 'fail' AND epoch_s < pe + 2
