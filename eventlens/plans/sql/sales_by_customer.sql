-- Money paid per customer, amounts rounded to cents then summed exactly.
SELECT o_custkey AS customer_id, sum(CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(38,2))) AS money
FROM orders GROUP BY o_custkey
