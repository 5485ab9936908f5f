-- Daily per-sensor digest: readings, jump alerts (by reading day), rising alerts (by arming
-- day), freezing readings and the temperature range.
WITH RECURSIVE ev AS (
  SELECT sensor_id, epoch_ms AS t, CAST(temperature AS DECIMAL(20,1)) AS v,
         row_number() OVER (PARTITION BY sensor_id ORDER BY epoch_ms, seq) AS rn
  FROM sensor_readings WHERE temperature IS NOT NULL
),
walk AS (
  SELECT sensor_id, rn, v AS prev, CAST(NULL AS BIGINT) AS armed, CAST(NULL AS BIGINT) AS fired
  FROM ev WHERE rn = 1
  UNION ALL
  SELECT e.sensor_id, e.rn, e.v,
         CASE WHEN e.v < w.prev THEN NULL
              WHEN e.v > w.prev THEN coalesce(CASE WHEN w.armed + 5000 >= e.t THEN w.armed END, e.t)
              ELSE CASE WHEN w.armed + 5000 >= e.t THEN w.armed END END,
         CASE WHEN w.armed + 5000 < e.t THEN w.armed END
  FROM walk w JOIN ev e ON e.sensor_id = w.sensor_id AND e.rn = w.rn + 1
),
last_rn AS (SELECT sensor_id, max(rn) AS rn FROM ev GROUP BY sensor_id),
rising AS (
SELECT sensor_id, fired AS armed_at, fired + 5000 AS fired_at FROM walk WHERE fired IS NOT NULL
UNION ALL
SELECT w.sensor_id, w.armed, w.armed + 5000 FROM walk w JOIN last_rn USING (sensor_id, rn) WHERE w.armed IS NOT NULL
),
jumps AS (
  SELECT sensor_id, epoch_ms FROM (
    SELECT sensor_id, epoch_ms, temperature,
           lag(temperature) OVER (PARTITION BY sensor_id ORDER BY epoch_ms, seq) AS prev
    FROM sensor_readings WHERE temperature IS NOT NULL)
  WHERE prev IS NOT NULL AND abs(CAST(temperature AS DECIMAL(20,1)) - CAST(prev AS DECIMAL(20,1))) > 10
),
base AS (
  SELECT sensor_id, epoch_ms // 86400000 AS d, count(*) AS readings,
         count(*) FILTER (WHERE temperature < 32) AS freezing,
         min(temperature) AS min_temperature, max(temperature) AS max_temperature
  FROM sensor_readings GROUP BY ALL
),
j AS (SELECT sensor_id, epoch_ms // 86400000 AS d, count(*) AS jumps FROM jumps GROUP BY ALL),
r AS (SELECT sensor_id, armed_at // 86400000 AS d, count(*) AS rising FROM rising GROUP BY ALL)
SELECT base.sensor_id, CAST(make_timestamp(base.d * 86400 * 1000000) AS DATE) AS day, readings,
       coalesce(j.jumps, 0) AS jumps, coalesce(r.rising, 0) AS rising, freezing, min_temperature, max_temperature
FROM base LEFT JOIN j USING (sensor_id, d) LEFT JOIN r USING (sensor_id, d)
