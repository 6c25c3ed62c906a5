-- Every stored pool snapshot with its names and its risk-weighted yield.
SELECT *, apybase + apyreward * coalesce(weight_coef, 0) AS apy_weighted
FROM {{named_snapshots}} AS p LEFT JOIN {{pool_coefficient}} AS c USING (pool_id)
