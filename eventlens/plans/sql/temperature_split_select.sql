-- Readings labelled high above 30 degrees, low otherwise.
SELECT seq, sensor_id, epoch_ms, temperature, CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS label
FROM sensor_readings WHERE temperature IS NOT NULL
