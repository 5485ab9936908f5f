-- BUILDING customers joined with their count of orders over 450,000.
WITH l AS (SELECT c_custkey AS id, c_name AS name FROM customer WHERE c_mktsegment = 'BUILDING'),
r AS (SELECT o_custkey AS id, count(*) AS big_orders FROM orders WHERE o_totalprice > 450000 AND o_custkey IS NOT NULL
      GROUP BY o_custkey)
SELECT id, name, big_orders FROM l JOIN r USING (id)
