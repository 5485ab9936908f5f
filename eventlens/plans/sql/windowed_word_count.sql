-- Token counts per tumbling 10 s window of receive time.
WITH t AS (SELECT time_bucket(INTERVAL 10 SECOND, received_at::TIMESTAMP) AS window_start,
                  unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word FROM socket_lines)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, word, count(*) AS count
FROM t WHERE word <> '' GROUP BY ALL
