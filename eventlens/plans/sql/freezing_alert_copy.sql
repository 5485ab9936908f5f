-- Every reading in main, plus an alert copy below 32 degrees.
SELECT seq, sensor_id, epoch_ms, temperature, 'main' AS output, CAST(NULL AS VARCHAR) AS msg FROM sensor_readings
UNION ALL
SELECT seq, sensor_id, epoch_ms, temperature, 'alert', 'freezing alert for ' || sensor_id FROM sensor_readings
WHERE temperature < 32
