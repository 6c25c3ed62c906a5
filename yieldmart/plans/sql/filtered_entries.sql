-- Every listed pool with the verdict of the pool filter.
SELECT *, CASE
    WHEN (symbol IN ('USDT', 'USDC', 'DAI')) IS NOT TRUE THEN 'symbol'
    WHEN (tvl_text::DOUBLE > 1000000) IS NOT TRUE THEN 'tvl'
    WHEN (apy_text::DOUBLE != 0) IS NOT TRUE THEN 'apy'
    ELSE 'kept'
END AS verdict
FROM {{data_elements}}
WHERE feed = 'pools'
