-- Distinct one-hash bitmap offsets (h = h * 61 + char, mod 2^29) per tumbling hour.
WITH v AS (
  SELECT epoch_s // 3600 * 3600 AS window_start,
         CASE WHEN user_id IS NOT NULL THEN
           list_reduce(list_transform(string_split(CAST(abs(user_id) AS VARCHAR), ''), lambda c: ascii(c)::BIGINT),
                       lambda h, c: (h * 61 + c) % 536870912, 0::BIGINT) END AS off
  FROM user_behavior WHERE behavior = 'pv'
)
SELECT window_start, window_start + 3600 AS window_end, count(DISTINCT off) AS visitors FROM v GROUP BY ALL
