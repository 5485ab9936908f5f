-- Cumulative temperature per sensor in (epoch_ms, seq) order.
SELECT seq, sensor_id, epoch_ms,
       CAST(sum(CAST(temperature AS DECIMAL(38,1))) OVER (PARTITION BY sensor_id ORDER BY epoch_ms, seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_sum
FROM sensor_readings
