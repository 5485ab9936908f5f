-- Retraction changelog of the running per-sensor average.
WITH a AS (SELECT seq, sensor_id, epoch_ms,
                  avg(temperature) OVER w AS a, count(*) OVER w AS n
           FROM sensor_readings
           WINDOW w AS (PARTITION BY sensor_id ORDER BY epoch_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
r AS (SELECT *, lag(a) OVER (PARTITION BY sensor_id ORDER BY epoch_ms, seq) AS pa FROM a)
SELECT seq, sensor_id, true AS is_add, a AS avg_temperature, n AS readings FROM r
UNION ALL
SELECT seq, sensor_id, false, pa, n - 1 FROM r WHERE n > 1
