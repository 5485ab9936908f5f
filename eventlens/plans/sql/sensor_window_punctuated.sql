-- Windowed minimum where only sensor_1 readings advance event time.
WITH m AS (SELECT *, max(CASE WHEN sensor_id = 'sensor_1' THEN epoch_ms - 1000 END)
                       OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
           FROM sensor_readings),
w AS (SELECT sensor_id, temperature, (epoch_ms // 5000 + i) * 5000 AS window_end, wm
      FROM m, range(1, 3) r(i) WHERE temperature IS NOT NULL)
SELECT sensor_id, window_end - 10000 AS window_start, window_end, min(temperature) AS min_temperature
FROM w WHERE wm IS NULL OR window_end > wm + 1 GROUP BY ALL
