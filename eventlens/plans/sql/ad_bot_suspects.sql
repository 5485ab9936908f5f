-- Users over the daily cap of 100 clicks on one ad on at least two UTC days.
WITH w AS (SELECT user_id, ad_id, epoch_s // 86400 AS d FROM ad_clicks
           QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, epoch_s // 86400 ORDER BY epoch_s, seq) = 101)
SELECT user_id, ad_id, count(*) AS days_over_cap,
       CAST(make_timestamp(min(d) * 86400 * 1000000) AS DATE) AS first_day,
       CAST(make_timestamp(max(d) * 86400 * 1000000) AS DATE) AS last_day
FROM w GROUP BY user_id, ad_id HAVING count(*) >= 2
