-- The three items that most buyers of an item also bought.
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy' AND user_id IS NOT NULL),
p AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS shared_buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY shared_buyers DESC, other_item_id) AS rank, other_item_id, shared_buyers
FROM p QUALIFY rank <= 3
