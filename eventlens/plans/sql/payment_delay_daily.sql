-- Exact quantiles of the time from order to payment per UTC day of the order.
WITH t AS (SELECT order_id, min(epoch_s) FILTER (WHERE event_type = 'create') AS c,
                  min(epoch_s) FILTER (WHERE event_type = 'pay') AS p
           FROM order_events GROUP BY order_id)
SELECT (to_timestamp(c) AT TIME ZONE 'UTC')::DATE AS day, count(*) AS paid_orders,
       quantile_cont((p - c)::DOUBLE, 0.5) AS median_delay_s, quantile_cont((p - c)::DOUBLE, 0.9) AS p90_delay_s
FROM t WHERE c IS NOT NULL AND p IS NOT NULL GROUP BY ALL
