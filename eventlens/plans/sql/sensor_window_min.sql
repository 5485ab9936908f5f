-- Minimum temperature per sensor, 10 s windows sliding by 5 s, 1 s watermark delay.
WITH m AS (SELECT *, max(epoch_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM sensor_readings),
w AS (SELECT sensor_id, temperature, (epoch_ms // 5000 + i) * 5000 AS window_end, seen
      FROM m, range(1, 3) r(i) WHERE temperature IS NOT NULL)
SELECT sensor_id, window_end - 10000 AS window_start, window_end, min(temperature) AS min_temperature
FROM w WHERE seen IS NULL OR window_end > seen - 999 GROUP BY ALL
