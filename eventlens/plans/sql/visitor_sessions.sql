-- Sessions per visitor, cut where more than 1800 s pass without an event.
WITH e AS (SELECT *, lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS before FROM user_behavior WHERE user_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN epoch_s - before <= 1800 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY epoch_s) AS session FROM e)
SELECT user_id, min(epoch_s) AS session_start, max(epoch_s) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(DISTINCT item_id) AS items, count(*) FILTER (WHERE behavior = 'buy') AS purchases
FROM s GROUP BY user_id, session
