-- Every nation with all region names, sorted, each followed by a space.
SELECT n_nationkey, n_name, (SELECT string_agg(r_name || ' ', '' ORDER BY r_name) FROM region) AS regions FROM nation
