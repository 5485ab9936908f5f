-- The three earliest order events of each type.
SELECT event_type, CAST(row_number() OVER (PARTITION BY event_type ORDER BY epoch_s, seq) AS INTEGER) AS rank,
       seq, order_id, epoch_s
FROM order_events QUALIFY rank <= 3
