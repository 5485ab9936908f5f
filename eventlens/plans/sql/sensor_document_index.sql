-- One all-string document per reading with a temperature.
SELECT CAST(seq AS VARCHAR) AS doc_id, sensor_id, CAST(temperature AS VARCHAR) AS temperature,
       CAST(epoch_ms AS VARCHAR) AS ts
FROM sensor_readings WHERE temperature IS NOT NULL
