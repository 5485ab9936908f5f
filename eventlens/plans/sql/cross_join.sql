-- Every region paired with every nation.
SELECT r_regionkey, r_name, n_nationkey, n_name FROM region CROSS JOIN nation
