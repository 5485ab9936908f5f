-- Every hour of a sensor with its last known temperature.
WITH r AS (SELECT *, epoch_ms // 3600000 * 3600000 AS hour FROM sensor_readings WHERE temperature IS NOT NULL),
hours AS (SELECT sensor_id, unnest(range(min(hour), max(hour) + 1, 3600000)) AS hour_start FROM r GROUP BY sensor_id),
last AS (SELECT sensor_id, hour, arg_max(temperature, (epoch_ms, seq)) AS temperature, count(*) AS n FROM r GROUP BY sensor_id, hour)
SELECT h.sensor_id, h.hour_start, l.temperature, CASE WHEN l.hour = h.hour_start THEN l.n ELSE 0 END AS readings
FROM hours h ASOF JOIN last l ON h.sensor_id = l.sensor_id AND h.hour_start >= l.hour
