-- Capped clicks per province, 1 h windows sliding by 5 s; windows close once event time reaches them.
WITH m AS (SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM ad_clicks),
c AS (SELECT * FROM m
      QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, epoch_s // 86400 ORDER BY epoch_s, seq) <= 100),
w AS (SELECT province, (epoch_s // 5 + i) * 5 AS window_end, seen FROM c, range(1, 721) r(i))
SELECT window_end - 3600 AS window_start, window_end, province, count(*) AS clicks
FROM w WHERE seen IS NULL OR window_end > seen GROUP BY ALL
