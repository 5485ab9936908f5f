-- High-temperature warnings and healthy notices.
SELECT seq, sensor_id, CASE WHEN temperature > 30 THEN temperature END AS temperature,
       CASE WHEN temperature > 30 THEN 'high temperature warning' ELSE 'healthy' END AS status
FROM sensor_readings WHERE temperature IS NOT NULL
