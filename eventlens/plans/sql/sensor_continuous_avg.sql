-- Average temperature and reading count per sensor.
SELECT sensor_id, avg(temperature) AS avg_temperature, count(*) AS readings FROM sensor_readings GROUP BY sensor_id
