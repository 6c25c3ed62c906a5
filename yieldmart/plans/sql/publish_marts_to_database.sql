SELECT 'pool_yield_mart' AS table_name, count(*) AS row_count,
    sum(tvlusd)::DECIMAL(38, 0) AS usd_total
FROM {{pool_yield_mart}}
UNION ALL
SELECT 'reward_token_mart', count(*), sum(mcap)::DECIMAL(38, 0) FROM {{reward_token_mart}}
