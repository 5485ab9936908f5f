-- Frequencies of lower-cased comma-separated tokens.
WITH t AS (SELECT unnest(string_split(lower(value), ',')) AS word FROM socket_lines)
SELECT word, count(*) AS count FROM t WHERE word <> '' GROUP BY word
