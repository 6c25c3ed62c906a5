-- The daily series of the staged pools, each under the symbol it was last staged with.
SELECT *
FROM {{daily_series}} AS series
JOIN (SELECT pool_id, arg_max(symbol, id) AS symbol FROM stg_pools GROUP BY ALL) USING (pool_id)
