-- Valid sensor messages re-published as reading records.
WITH p AS (SELECT msg_offset, string_split(line, ',') AS f FROM sensor_lines),
q AS (SELECT msg_offset, len(f) AS n,
             regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '') AS a,
             regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '') AS b,
             regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '') AS c FROM p)
SELECT msg_offset, 'SensorReading(' || a || ',' || CAST(CAST(b AS BIGINT) AS VARCHAR) || ','
       || CAST(CAST(c AS DOUBLE) AS VARCHAR) || ')' AS value
FROM q WHERE n >= 3 AND a <> '' AND regexp_full_match(b, '[+-]?[0-9]+')
  AND regexp_full_match(c, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(b AS BIGINT) IS NOT NULL
