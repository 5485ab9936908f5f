-- Runs of failures per address that hit at least three accounts, and how many of them were entered.
WITH f AS (SELECT *, lag(epoch_s) OVER (PARTITION BY ip ORDER BY epoch_s, seq) AS before
           FROM login_events WHERE event_type = 'fail' AND ip IS NOT NULL),
r AS (SELECT *, sum(CASE WHEN epoch_s - before <= 3600 THEN 0 ELSE 1 END) OVER (PARTITION BY ip ORDER BY epoch_s, seq) AS run FROM f),
s AS (SELECT ip, run, min(epoch_s) AS first_fail_time, max(epoch_s) AS last_fail_time, count(*) AS fails, count(DISTINCT user_id) AS users
      FROM r GROUP BY ip, run HAVING count(DISTINCT user_id) >= 3),
a AS (SELECT ip, run, user_id, min(row(epoch_s, seq)) AS failed_at FROM r GROUP BY ip, run, user_id),
e AS (SELECT a.ip, a.run, count(DISTINCT a.user_id) AS entered FROM a JOIN s USING (ip, run)
      JOIN login_events l ON l.ip = a.ip AND l.user_id = a.user_id AND l.event_type = 'success'
       AND row(l.epoch_s, l.seq) > a.failed_at AND l.epoch_s <= s.last_fail_time + 3600 GROUP BY a.ip, a.run)
SELECT ip, first_fail_time, last_fail_time, fails, users, coalesce(entered, 0) AS entered FROM s LEFT JOIN e USING (ip, run)
