-- Hourly shop funnel: views, carts, favourites, purchases, buyers and purchases per view.
SELECT epoch_s // 3600 * 3600 AS window_start,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(DISTINCT CASE WHEN behavior = 'buy' THEN user_id END) AS buyers,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN count(*) FILTER (WHERE behavior = 'buy') / count(*) FILTER (WHERE behavior = 'pv') END AS buy_per_view
FROM user_behavior GROUP BY ALL
