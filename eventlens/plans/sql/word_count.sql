-- Whitespace token frequencies.
WITH t AS (SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word FROM socket_lines)
SELECT word, count(*) AS count FROM t WHERE word <> '' GROUP BY word
