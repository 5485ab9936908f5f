-- Rolling fold per sensor: first reading unchanged, then first time + k - 1 and temperature + 10.
WITH r AS (SELECT *, row_number() OVER w AS k, first_value(epoch_ms) OVER w AS f
           FROM sensor_readings WHERE temperature IS NOT NULL
           WINDOW w AS (PARTITION BY sensor_id ORDER BY epoch_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, sensor_id, f + k - 1 AS epoch_ms, CASE WHEN k = 1 THEN temperature ELSE temperature + 10 END AS temperature
FROM r
