-- One text report per window end of the top-three item ranking.
WITH v AS (SELECT item_id, epoch_s FROM user_behavior WHERE behavior = 'pv'),
c AS (SELECT (epoch_s // 300 + i) * 300 AS window_end, item_id, count(*) AS views
      FROM v, range(1, 13) r(i) GROUP BY ALL),
k AS (SELECT window_end, item_id, views,
             row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id) AS rank
      FROM c QUALIFY rank <= 3)
SELECT window_end,
       'window end: ' || strftime(make_timestamp(window_end * 1000000), '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No' || rank || ': item_id=' || item_id || ' views=' || views, chr(10) ORDER BY rank) AS report
FROM k GROUP BY window_end
