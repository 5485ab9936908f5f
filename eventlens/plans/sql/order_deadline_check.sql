-- Paid or timed out at each order's 15-minute deadline.
WITH t AS (SELECT order_id, min(epoch_s) FILTER (WHERE event_type = 'create') AS c,
                  min(epoch_s) FILTER (WHERE event_type = 'pay') AS p
           FROM order_events GROUP BY order_id)
SELECT order_id, CASE WHEN p IS NOT NULL AND p <= c + 900 THEN 'paid' ELSE 'timeout' END AS status, c + 900 AS deadline
FROM t WHERE c IS NOT NULL AND (p IS NULL OR p >= c)
