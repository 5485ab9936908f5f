-- Order events per event type.
SELECT event_type, count(*) AS events FROM order_events GROUP BY event_type
