-- Readings below 42 degrees diverted to alerts.
SELECT seq, sensor_id, epoch_ms, temperature,
       CASE WHEN temperature < 42 THEN 'alert' ELSE 'main' END AS output,
       CASE WHEN temperature < 42 THEN 'freezing alert for ' || sensor_id END AS msg
FROM sensor_readings
