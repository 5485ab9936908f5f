-- Mean temperature per sensor per tumbling 10 s window; windows already passed by event time drop rows.
WITH m AS (SELECT *, max(epoch_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM sensor_readings)
SELECT sensor_id, epoch_ms // 10000 * 10000 AS window_start, epoch_ms // 10000 * 10000 + 10000 AS window_end,
       avg(temperature) AS avg_temperature, count(*) AS readings
FROM m WHERE temperature IS NOT NULL AND (seen IS NULL OR epoch_ms // 10000 * 10000 + 10000 > seen)
GROUP BY ALL
