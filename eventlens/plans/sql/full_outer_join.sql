-- Full outer join of BUILDING customers and big-order counts, missing sides filled.
WITH l AS (SELECT c_custkey AS id, c_name AS name FROM customer WHERE c_mktsegment = 'BUILDING'),
r AS (SELECT o_custkey AS id, count(*) AS big_orders FROM orders WHERE o_totalprice > 450000 AND o_custkey IS NOT NULL
      GROUP BY o_custkey)
SELECT coalesce(l.id, r.id) AS id, CASE WHEN l.id IS NULL THEN '-' ELSE l.name END AS name,
       coalesce(r.big_orders, 0) AS big_orders
FROM l FULL JOIN r ON l.id = r.id
