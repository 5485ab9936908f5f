-- Each sensor's last non-NULL temperature as text.
SELECT sensor_id AS field, CAST(arg_max(temperature, (epoch_ms, seq)) AS VARCHAR) AS value
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id
