-- Total age per exact student name.
WITH p AS (SELECT line_id, string_split(line, ' ') AS f FROM student_lines),
s AS (SELECT line_id, CAST(f[1] AS BIGINT) AS id, f[2] AS name, CAST(f[3] AS INTEGER) AS age FROM p
      WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
        AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
SELECT name, sum(age) AS total_age FROM s GROUP BY name
