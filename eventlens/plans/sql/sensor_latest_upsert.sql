-- Each sensor's last non-NULL temperature.
SELECT sensor_id AS sensor, arg_max(temperature, (epoch_ms, seq)) AS temp
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id
