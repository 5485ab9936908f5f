-- Final payment outcome per order from its earliest create and earliest pay.
WITH t AS (SELECT order_id, min(epoch_s) FILTER (WHERE event_type = 'create') AS c,
                  min(epoch_s) FILTER (WHERE event_type = 'pay') AS p
           FROM order_events GROUP BY order_id)
SELECT order_id,
       CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'paid'
            WHEN c IS NOT NULL AND p IS NOT NULL THEN 'paid_late'
            WHEN c IS NOT NULL THEN 'timeout' ELSE 'pay_without_create' END AS status,
       c AS create_time, p AS pay_time
FROM t WHERE c IS NOT NULL OR p IS NOT NULL
