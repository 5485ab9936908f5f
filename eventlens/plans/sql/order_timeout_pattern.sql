-- First create of each order followed, in (epoch_s, seq) order, by a pay within 900 s.
WITH c AS (SELECT order_id, epoch_s, seq FROM order_events WHERE event_type = 'create'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY epoch_s, seq) = 1),
p AS (SELECT c.order_id, min(o.epoch_s) AS pe FROM c JOIN order_events o
        ON o.order_id = c.order_id AND o.event_type = 'pay'
       AND (o.epoch_s > c.epoch_s OR (o.epoch_s = c.epoch_s AND o.seq > c.seq))
      GROUP BY c.order_id)
SELECT c.order_id, CASE WHEN p.pe < c.epoch_s + 900 THEN 'payed successfully' ELSE 'timeout' END AS result,
       c.epoch_s AS create_time, CASE WHEN p.pe < c.epoch_s + 900 THEN p.pe END AS pay_time
FROM c LEFT JOIN p USING (order_id)
