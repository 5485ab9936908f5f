-- Cart items older than a day that their visitor has not bought since.
WITH c AS (SELECT user_id, item_id, max(epoch_s) AS cart_time FROM user_behavior
           WHERE behavior = 'cart' AND user_id IS NOT NULL GROUP BY user_id, item_id)
SELECT user_id, item_id, cart_time FROM c
WHERE cart_time <= (SELECT max(epoch_s) FROM user_behavior) - 86400
  AND NOT EXISTS (SELECT 1 FROM user_behavior b WHERE b.behavior = 'buy' AND b.user_id = c.user_id
                  AND b.item_id IS NOT DISTINCT FROM c.item_id AND b.epoch_s >= c.cart_time)
